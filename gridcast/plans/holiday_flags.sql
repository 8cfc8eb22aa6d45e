-- Whether each hour of the hot regions' electricity grids falls on a holiday of that region ('ALL' applies everywhere).
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), rg_ds AS (SELECT d.dataset_id, m.region FROM datasets d JOIN (VALUES ('electricity_NSW', 'NSW'), ('electricity_QLD', 'QLD'), ('electricity_SA', 'SA'), ('electricity_VIC', 'VIC')) m(name, region) ON d.name = m.name
), rg_ev AS (SELECT e.*, r.region FROM ev e JOIN rg_ds r USING (dataset_id)
), rg_ts AS (SELECT region, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price FROM rg_ev WHERE 1=1 GROUP BY region, ts
), rg_h AS (SELECT region, date_trunc('hour', ts) AS hour, avg(price) AS price FROM rg_ts GROUP BY 1, 2
), rg_b AS (SELECT region, min(hour) AS lo, max(hour) AS hi FROM rg_h GROUP BY 1
), rg AS (
  SELECT g.region, g.hour, h.price FROM (SELECT region, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM rg_b) g
  LEFT JOIN rg_h h ON g.region = h.region AND g.hour = h.hour
),
hd AS (
  SELECT DISTINCT r.region, h.holiday_date FROM holidays h
  JOIN (VALUES ('NSW'), ('QLD'), ('SA'), ('VIC')) r(region)
    ON upper(trim(h.region)) = r.region OR upper(trim(h.region)) = 'ALL'
)
SELECT g.region, g.hour AS ts, EXISTS (SELECT 1 FROM hd WHERE hd.region = g.region AND hd.holiday_date = CAST(g.hour AS DATE)) AS is_holiday
FROM rg g
