-- The hot regions' hourly weather means as region-suffixed columns, one row per hour on any of the four grids.
WITH evw AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), rg_ds AS (SELECT d.dataset_id, m.region FROM datasets d JOIN (VALUES ('weather_NSW', 'NSW'), ('weather_QLD', 'QLD'), ('weather_SA', 'SA'), ('weather_VIC', 'VIC')) m(name, region) ON d.name = m.name
), rg_ev AS (SELECT e.*, r.region FROM evw e JOIN rg_ds r USING (dataset_id)
), rg_ts AS (SELECT region, ts, avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature, avg(CASE WHEN NOT isnan(rainProb) THEN rainProb END) AS rainProb, avg(CASE WHEN NOT isnan(windSpeed) THEN windSpeed END) AS windSpeed, avg(CASE WHEN NOT isnan(windDirection) THEN windDirection END) AS windDirection, avg(CASE WHEN NOT isnan(cloudCover) THEN cloudCover END) AS cloudCover, avg(CASE WHEN NOT isnan(pressure) THEN pressure END) AS pressure FROM rg_ev WHERE 1=1 GROUP BY region, ts
), rg_h AS (SELECT region, date_trunc('hour', ts) AS hour, avg(temperature) AS temperature, avg(rainProb) AS rainProb, avg(windSpeed) AS windSpeed, avg(windDirection) AS windDirection, avg(cloudCover) AS cloudCover, avg(pressure) AS pressure FROM rg_ts GROUP BY 1, 2
), rg_b AS (SELECT region, min(hour) AS lo, max(hour) AS hi FROM rg_h GROUP BY 1
), rg AS (
  SELECT g.region, g.hour, h.temperature, h.rainProb, h.windSpeed, h.windDirection, h.cloudCover, h.pressure FROM (SELECT region, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM rg_b) g
  LEFT JOIN rg_h h ON g.region = h.region AND g.hour = h.hour
)
SELECT hour AS ts, max(CASE WHEN region = 'NSW' THEN temperature END) AS temperature_NSW, max(CASE WHEN region = 'NSW' THEN rainProb END) AS rainProb_NSW, max(CASE WHEN region = 'NSW' THEN windSpeed END) AS windSpeed_NSW, max(CASE WHEN region = 'NSW' THEN windDirection END) AS windDirection_NSW, max(CASE WHEN region = 'NSW' THEN cloudCover END) AS cloudCover_NSW, max(CASE WHEN region = 'NSW' THEN pressure END) AS pressure_NSW, max(CASE WHEN region = 'QLD' THEN temperature END) AS temperature_QLD, max(CASE WHEN region = 'QLD' THEN rainProb END) AS rainProb_QLD, max(CASE WHEN region = 'QLD' THEN windSpeed END) AS windSpeed_QLD, max(CASE WHEN region = 'QLD' THEN windDirection END) AS windDirection_QLD, max(CASE WHEN region = 'QLD' THEN cloudCover END) AS cloudCover_QLD, max(CASE WHEN region = 'QLD' THEN pressure END) AS pressure_QLD, max(CASE WHEN region = 'SA' THEN temperature END) AS temperature_SA, max(CASE WHEN region = 'SA' THEN rainProb END) AS rainProb_SA, max(CASE WHEN region = 'SA' THEN windSpeed END) AS windSpeed_SA, max(CASE WHEN region = 'SA' THEN windDirection END) AS windDirection_SA, max(CASE WHEN region = 'SA' THEN cloudCover END) AS cloudCover_SA, max(CASE WHEN region = 'SA' THEN pressure END) AS pressure_SA, max(CASE WHEN region = 'VIC' THEN temperature END) AS temperature_VIC, max(CASE WHEN region = 'VIC' THEN rainProb END) AS rainProb_VIC, max(CASE WHEN region = 'VIC' THEN windSpeed END) AS windSpeed_VIC, max(CASE WHEN region = 'VIC' THEN windDirection END) AS windDirection_VIC, max(CASE WHEN region = 'VIC' THEN cloudCover END) AS cloudCover_VIC, max(CASE WHEN region = 'VIC' THEN pressure END) AS pressure_VIC FROM rg GROUP BY hour
