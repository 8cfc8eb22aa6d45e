-- All signals of the dataset named electricity_NSW over [2025-07-01, 2025-08-01), one row per event.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1)
SELECT event_id, ts, periodType, CASE WHEN NOT isnan(price) THEN price END AS price, CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END AS scheduledGeneration
FROM ev WHERE dataset_id IN (SELECT dataset_id FROM datasets WHERE name = 'electricity_NSW')
  AND ts >= TIMESTAMP '2025-07-01 00:00:00' AND ts < TIMESTAMP '2025-08-01 00:00:00'
