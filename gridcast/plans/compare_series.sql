-- Hourly price of electricity_NSW beside the differenced hourly temperature of weather_NSW, 2025-07-01 to 2025-07-15 inclusive.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), evw AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1),
e1 AS (SELECT * FROM ev WHERE dataset_id IN (SELECT dataset_id FROM datasets WHERE name = 'electricity_NSW')),
e2 AS (SELECT * FROM evw WHERE dataset_id IN (SELECT dataset_id FROM datasets WHERE name = 'weather_NSW')),
s1_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price FROM e1 WHERE 1=1 GROUP BY dataset_id, ts
), s1_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(price) AS price FROM s1_ts GROUP BY 1, 2
), s1_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM s1_h GROUP BY 1
), s1 AS (
  SELECT g.dataset_id, g.hour, h.price FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM s1_b) g
  LEFT JOIN s1_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
), s2_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature FROM e2 WHERE 1=1 GROUP BY dataset_id, ts
), s2_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(temperature) AS temperature FROM s2_ts GROUP BY 1, 2
), s2_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM s2_h GROUP BY 1
), s2 AS (
  SELECT g.dataset_id, g.hour, h.temperature FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM s2_b) g
  LEFT JOIN s2_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
),
a AS (SELECT hour AS ts, price AS value_1 FROM s1 WHERE hour BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2025-07-15 00:00:00'),
b AS (SELECT hour AS ts, temperature - lag(temperature) OVER (ORDER BY hour) AS value_2 FROM s2
      WHERE hour BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2025-07-15 00:00:00')
SELECT coalesce(a.ts, b.ts) AS ts, a.value_1, b.value_2 FROM a FULL OUTER JOIN b ON a.ts = b.ts
