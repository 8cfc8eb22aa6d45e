-- Maximal runs of empty hours between each dataset's first and last occupied hour, both feeds.
WITH occ AS (
  SELECT DISTINCT dataset_id, date_trunc('hour', ts) AS hour FROM market_events
  UNION SELECT DISTINCT dataset_id, date_trunc('hour', ts) FROM weather_events
), nx AS (SELECT dataset_id, hour, lead(hour) OVER (PARTITION BY dataset_id ORDER BY hour) AS nxt FROM occ)
SELECT dataset_id, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
  CAST(date_diff('hour', hour, nxt) - 1 AS BIGINT) AS n_hours
FROM nx WHERE nxt IS NOT NULL AND date_diff('hour', hour, nxt) > 1
