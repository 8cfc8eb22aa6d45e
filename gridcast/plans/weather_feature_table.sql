-- Per weather dataset, the hourly six measures and their hour-to-hour diffs.
WITH evw AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), hg_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature, avg(CASE WHEN NOT isnan(rainProb) THEN rainProb END) AS rainProb, avg(CASE WHEN NOT isnan(windSpeed) THEN windSpeed END) AS windSpeed, avg(CASE WHEN NOT isnan(windDirection) THEN windDirection END) AS windDirection, avg(CASE WHEN NOT isnan(cloudCover) THEN cloudCover END) AS cloudCover, avg(CASE WHEN NOT isnan(pressure) THEN pressure END) AS pressure FROM evw WHERE 1=1 GROUP BY dataset_id, ts
), hg_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(temperature) AS temperature, avg(rainProb) AS rainProb, avg(windSpeed) AS windSpeed, avg(windDirection) AS windDirection, avg(cloudCover) AS cloudCover, avg(pressure) AS pressure FROM hg_ts GROUP BY 1, 2
), hg_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM hg_h GROUP BY 1
), hg AS (
  SELECT g.dataset_id, g.hour, h.temperature, h.rainProb, h.windSpeed, h.windDirection, h.cloudCover, h.pressure FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM hg_b) g
  LEFT JOIN hg_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
)
SELECT dataset_id, hour AS ts, temperature, temperature - lag(temperature) OVER w AS d_temperature, rainProb, rainProb - lag(rainProb) OVER w AS d_rainProb, windSpeed, windSpeed - lag(windSpeed) OVER w AS d_windSpeed, windDirection, windDirection - lag(windDirection) OVER w AS d_windDirection, cloudCover, cloudCover - lag(cloudCover) OVER w AS d_cloudCover, pressure, pressure - lag(pressure) OVER w AS d_pressure FROM hg WINDOW w AS (PARTITION BY dataset_id ORDER BY hour)
