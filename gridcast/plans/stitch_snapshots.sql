-- Snapshot A (price_NSW, price_QLD; June-August) and B (price_QLD, price_SA; from 25 August) appended by column name.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), rg_ds AS (SELECT d.dataset_id, m.region FROM datasets d JOIN (VALUES ('electricity_NSW', 'NSW'), ('electricity_QLD', 'QLD'), ('electricity_SA', 'SA')) m(name, region) ON d.name = m.name
), rg_ev AS (SELECT e.*, r.region FROM ev e JOIN rg_ds r USING (dataset_id)
), rg_ts AS (SELECT region, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price FROM rg_ev WHERE 1=1 GROUP BY region, ts
), rg_h AS (SELECT region, date_trunc('hour', ts) AS hour, avg(price) AS price FROM rg_ts GROUP BY 1, 2
), rg_b AS (SELECT region, min(hour) AS lo, max(hour) AS hi FROM rg_h GROUP BY 1
), rg AS (
  SELECT g.region, g.hour, h.price FROM (SELECT region, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM rg_b) g
  LEFT JOIN rg_h h ON g.region = h.region AND g.hour = h.hour
),
w AS (SELECT hour AS ts, max(CASE WHEN region = 'NSW' THEN price END) AS price_NSW, max(CASE WHEN region = 'QLD' THEN price END) AS price_QLD, max(CASE WHEN region = 'SA' THEN price END) AS price_SA FROM rg GROUP BY hour )
SELECT 'A' AS snapshot, ts, price_NSW, price_QLD, NULL::DOUBLE AS price_SA FROM w
WHERE ts >= TIMESTAMP '2025-06-01 00:00:00' AND ts < TIMESTAMP '2025-09-01 00:00:00' AND (price_NSW IS NOT NULL OR price_QLD IS NOT NULL)
UNION ALL
SELECT 'B', ts, NULL::DOUBLE, price_QLD, price_SA FROM w
WHERE ts >= TIMESTAMP '2025-08-25 00:00:00' AND ts < TIMESTAMP '2025-12-01 00:00:00' AND (price_QLD IS NOT NULL OR price_SA IS NOT NULL)
