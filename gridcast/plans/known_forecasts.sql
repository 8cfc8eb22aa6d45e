-- For every hour and the 24 after it, the last market price forecast that had arrived by then, and the hour's mean price.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), hg_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM ev WHERE 1=1 GROUP BY dataset_id, ts
), hg_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM hg_ts GROUP BY 1, 2
), hg_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM hg_h GROUP BY 1
), hg AS (
  SELECT g.dataset_id, g.hour, h.price, h.scheduledGeneration FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM hg_b) g
  LEFT JOIN hg_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
), fc AS (
  SELECT dataset_id, date_trunc('hour', ts) AS ts, event_id, ingested_ts, price FROM ev
  WHERE periodType = 'Forecast' AND price IS NOT NULL AND NOT isnan(price)
)
SELECT o.dataset_id, o.hour AS origin_ts, CAST(date_diff('hour', o.hour, fc.ts) AS INTEGER) AS horizon, fc.ts,
  fc.price AS known_price, fc.ingested_ts AS arrived_ts, t.price
FROM hg o JOIN fc ON fc.dataset_id = o.dataset_id AND fc.ts > o.hour AND fc.ts <= o.hour + INTERVAL 24 HOUR AND fc.ingested_ts <= o.hour
LEFT JOIN hg t ON t.dataset_id = o.dataset_id AND t.hour = fc.ts
QUALIFY row_number() OVER (PARTITION BY o.dataset_id, o.hour, fc.ts ORDER BY fc.ingested_ts DESC, fc.event_id DESC) = 1
