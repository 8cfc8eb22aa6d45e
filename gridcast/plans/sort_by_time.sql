-- Distinct events of electricity_NSW in (ts, event_id) order with 0-based positions.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1)
SELECT event_id, ts, row_number() OVER (ORDER BY ts, event_id) - 1 AS position
FROM ev WHERE dataset_id IN (SELECT dataset_id FROM datasets WHERE name = 'electricity_NSW')
