-- The four hot regions' hourly price and generation on the hours of electricity_NSW's grid.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), rg_ds AS (SELECT d.dataset_id, m.region FROM datasets d JOIN (VALUES ('electricity_NSW', 'NSW'), ('electricity_QLD', 'QLD'), ('electricity_SA', 'SA'), ('electricity_VIC', 'VIC')) m(name, region) ON d.name = m.name
), rg_ev AS (SELECT e.*, r.region FROM ev e JOIN rg_ds r USING (dataset_id)
), rg_ts AS (SELECT region, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM rg_ev WHERE 1=1 GROUP BY region, ts
), rg_h AS (SELECT region, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM rg_ts GROUP BY 1, 2
), rg_b AS (SELECT region, min(hour) AS lo, max(hour) AS hi FROM rg_h GROUP BY 1
), rg AS (
  SELECT g.region, g.hour, h.price, h.scheduledGeneration FROM (SELECT region, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM rg_b) g
  LEFT JOIN rg_h h ON g.region = h.region AND g.hour = h.hour
)
SELECT hour AS ts, max(CASE WHEN region = 'NSW' THEN price END) AS price_NSW, max(CASE WHEN region = 'NSW' THEN scheduledGeneration END) AS scheduledGeneration_NSW, max(CASE WHEN region = 'QLD' THEN price END) AS price_QLD, max(CASE WHEN region = 'QLD' THEN scheduledGeneration END) AS scheduledGeneration_QLD, max(CASE WHEN region = 'SA' THEN price END) AS price_SA, max(CASE WHEN region = 'SA' THEN scheduledGeneration END) AS scheduledGeneration_SA, max(CASE WHEN region = 'VIC' THEN price END) AS price_VIC, max(CASE WHEN region = 'VIC' THEN scheduledGeneration END) AS scheduledGeneration_VIC FROM rg GROUP BY hour HAVING max(CASE WHEN region = 'NSW' THEN 1 END) IS NOT NULL
