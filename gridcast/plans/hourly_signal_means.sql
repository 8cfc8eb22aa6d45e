-- Long table of hourly means of every numeric signal on each dataset's grid, for all rows and the Forecast variant.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), evw AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), ma_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM ev WHERE 1=1 GROUP BY dataset_id, ts
), ma_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM ma_ts GROUP BY 1, 2
), ma_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM ma_h GROUP BY 1
), ma AS (
  SELECT g.dataset_id, g.hour, h.price, h.scheduledGeneration FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM ma_b) g
  LEFT JOIN ma_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
), mf_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM ev WHERE periodType = 'Forecast' GROUP BY dataset_id, ts
), mf_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM mf_ts GROUP BY 1, 2
), mf_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM mf_h GROUP BY 1
), mf AS (
  SELECT g.dataset_id, g.hour, h.price, h.scheduledGeneration FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM mf_b) g
  LEFT JOIN mf_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
), wa_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature, avg(CASE WHEN NOT isnan(rainProb) THEN rainProb END) AS rainProb, avg(CASE WHEN NOT isnan(windSpeed) THEN windSpeed END) AS windSpeed, avg(CASE WHEN NOT isnan(windDirection) THEN windDirection END) AS windDirection, avg(CASE WHEN NOT isnan(cloudCover) THEN cloudCover END) AS cloudCover, avg(CASE WHEN NOT isnan(pressure) THEN pressure END) AS pressure FROM evw WHERE 1=1 GROUP BY dataset_id, ts
), wa_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(temperature) AS temperature, avg(rainProb) AS rainProb, avg(windSpeed) AS windSpeed, avg(windDirection) AS windDirection, avg(cloudCover) AS cloudCover, avg(pressure) AS pressure FROM wa_ts GROUP BY 1, 2
), wa_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM wa_h GROUP BY 1
), wa AS (
  SELECT g.dataset_id, g.hour, h.temperature, h.rainProb, h.windSpeed, h.windDirection, h.cloudCover, h.pressure FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM wa_b) g
  LEFT JOIN wa_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
)
SELECT dataset_id, 'all' AS variant, 'price' AS signal, hour, price AS value FROM ma
UNION ALL SELECT dataset_id, 'all', 'scheduledGeneration', hour, scheduledGeneration FROM ma
UNION ALL SELECT dataset_id, 'Forecast', 'price', hour, price FROM mf
UNION ALL SELECT dataset_id, 'Forecast', 'scheduledGeneration', hour, scheduledGeneration FROM mf
UNION ALL SELECT dataset_id, 'all', 'temperature', hour, temperature FROM wa UNION ALL SELECT dataset_id, 'all', 'rainProb', hour, rainProb FROM wa UNION ALL SELECT dataset_id, 'all', 'windSpeed', hour, windSpeed FROM wa UNION ALL SELECT dataset_id, 'all', 'windDirection', hour, windDirection FROM wa UNION ALL SELECT dataset_id, 'all', 'cloudCover', hour, cloudCover FROM wa UNION ALL SELECT dataset_id, 'all', 'pressure', hour, pressure FROM wa
