-- Hours where both the complete regional features and the complete price targets exist, with one-sided counts.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), evw AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), re_ds AS (SELECT d.dataset_id, m.region FROM datasets d JOIN (VALUES ('electricity_NSW', 'NSW'), ('electricity_QLD', 'QLD'), ('electricity_SA', 'SA'), ('electricity_VIC', 'VIC')) m(name, region) ON d.name = m.name
), re_ev AS (SELECT e.*, r.region FROM ev e JOIN re_ds r USING (dataset_id)
), re_ts AS (SELECT region, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price FROM re_ev WHERE 1=1 GROUP BY region, ts
), re_h AS (SELECT region, date_trunc('hour', ts) AS hour, avg(price) AS price FROM re_ts GROUP BY 1, 2
), re_b AS (SELECT region, min(hour) AS lo, max(hour) AS hi FROM re_h GROUP BY 1
), re AS (
  SELECT g.region, g.hour, h.price FROM (SELECT region, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM re_b) g
  LEFT JOIN re_h h ON g.region = h.region AND g.hour = h.hour
), rw_ds AS (SELECT d.dataset_id, m.region FROM datasets d JOIN (VALUES ('weather_NSW', 'NSW'), ('weather_QLD', 'QLD'), ('weather_SA', 'SA'), ('weather_VIC', 'VIC')) m(name, region) ON d.name = m.name
), rw_ev AS (SELECT e.*, r.region FROM evw e JOIN rw_ds r USING (dataset_id)
), rw_ts AS (SELECT region, ts, avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature, avg(CASE WHEN NOT isnan(windSpeed) THEN windSpeed END) AS windSpeed FROM rw_ev WHERE 1=1 GROUP BY region, ts
), rw_h AS (SELECT region, date_trunc('hour', ts) AS hour, avg(temperature) AS temperature, avg(windSpeed) AS windSpeed FROM rw_ts GROUP BY 1, 2
), rw_b AS (SELECT region, min(hour) AS lo, max(hour) AS hi FROM rw_h GROUP BY 1
), rw AS (
  SELECT g.region, g.hour, h.temperature, h.windSpeed FROM (SELECT region, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM rw_b) g
  LEFT JOIN rw_h h ON g.region = h.region AND g.hour = h.hour
),
anchor AS (SELECT hour FROM re WHERE region = 'NSW'),
js AS (SELECT a.hour AS ts, max(CASE WHEN e.region = 'NSW' THEN e.price END) AS price_NSW, (SELECT max(temperature) FROM rw WHERE rw.region = 'NSW' AND rw.hour = a.hour) AS temperature_NSW, (SELECT max(windSpeed) FROM rw WHERE rw.region = 'NSW' AND rw.hour = a.hour) AS windSpeed_NSW, max(CASE WHEN e.region = 'QLD' THEN e.price END) AS price_QLD, (SELECT max(temperature) FROM rw WHERE rw.region = 'QLD' AND rw.hour = a.hour) AS temperature_QLD, (SELECT max(windSpeed) FROM rw WHERE rw.region = 'QLD' AND rw.hour = a.hour) AS windSpeed_QLD, max(CASE WHEN e.region = 'SA' THEN e.price END) AS price_SA, (SELECT max(temperature) FROM rw WHERE rw.region = 'SA' AND rw.hour = a.hour) AS temperature_SA, (SELECT max(windSpeed) FROM rw WHERE rw.region = 'SA' AND rw.hour = a.hour) AS windSpeed_SA, max(CASE WHEN e.region = 'VIC' THEN e.price END) AS price_VIC, (SELECT max(temperature) FROM rw WHERE rw.region = 'VIC' AND rw.hour = a.hour) AS temperature_VIC, (SELECT max(windSpeed) FROM rw WHERE rw.region = 'VIC' AND rw.hour = a.hour) AS windSpeed_VIC
  FROM anchor a LEFT JOIN re e ON e.hour = a.hour GROUP BY a.hour),
fe AS (SELECT ts FROM js WHERE price_NSW IS NOT NULL AND temperature_NSW IS NOT NULL AND windSpeed_NSW IS NOT NULL AND price_QLD IS NOT NULL AND temperature_QLD IS NOT NULL AND windSpeed_QLD IS NOT NULL AND price_SA IS NOT NULL AND temperature_SA IS NOT NULL AND windSpeed_SA IS NOT NULL AND price_VIC IS NOT NULL AND temperature_VIC IS NOT NULL AND windSpeed_VIC IS NOT NULL),
te AS (SELECT ts FROM js WHERE price_NSW IS NOT NULL AND price_QLD IS NOT NULL AND price_SA IS NOT NULL AND price_VIC IS NOT NULL),
cnt AS (SELECT (SELECT count(*) FROM fe WHERE ts NOT IN (SELECT ts FROM te)) AS n_feature_only,
               (SELECT count(*) FROM te WHERE ts NOT IN (SELECT ts FROM fe)) AS n_target_only)
SELECT fe.ts, cnt.n_feature_only, cnt.n_target_only FROM fe JOIN te USING (ts) CROSS JOIN cnt
