-- Daily nearest-rank (ceil(q n)-th value) median, 90th and 99th percentile price per electricity dataset.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), v AS (
  SELECT dataset_id, CAST(ts AS DATE) AS day, CASE WHEN NOT isnan(price) THEN price END AS x FROM ev WHERE CASE WHEN NOT isnan(price) THEN price END IS NOT NULL
), r AS (
  SELECT dataset_id, day, x, row_number() OVER (PARTITION BY dataset_id, day ORDER BY x) AS rn,
    count(*) OVER (PARTITION BY dataset_id, day) AS n FROM v
)
SELECT dataset_id, day, n,
  max(CASE WHEN rn = ceil(0.5 * n) THEN x END) AS p50,
  max(CASE WHEN rn = ceil(0.9 * n) THEN x END) AS p90,
  max(CASE WHEN rn = ceil(0.99 * n) THEN x END) AS p99
FROM r GROUP BY dataset_id, day, n
