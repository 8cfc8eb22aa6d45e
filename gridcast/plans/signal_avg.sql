-- Mean of each electricity signal over the distinct events at one dataset and exact timestamp.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1)
SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration, count(*) AS n_events
FROM ev GROUP BY dataset_id, ts
