-- Late events (delay over 2 hours) and the longest delay per feed, dataset and event day.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), evw AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), a AS (
  SELECT 'market' AS source, dataset_id, ts, epoch_us(ingested_ts) - epoch_us(ts) AS us FROM ev
  UNION ALL SELECT 'weather', dataset_id, ts, epoch_us(ingested_ts) - epoch_us(ts) FROM evw
)
SELECT source, dataset_id, CAST(ts AS DATE) AS day, count(*) AS n_events,
  count(*) FILTER (WHERE us > 7200000000) AS n_late, CAST(max(floor(us / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM a GROUP BY 1, 2, 3
