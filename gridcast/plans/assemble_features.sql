-- The nine ordered features of each complete hourly row as one list of doubles.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), per_ts AS (
  SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS p, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS g,
    avg(CASE WHEN periodType = 'Forecast' THEN CASE WHEN NOT isnan(price) THEN price END END) AS pf,
    avg(CASE WHEN periodType = 'Forecast' THEN CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END END) AS gf
  FROM ev GROUP BY dataset_id, ts
), hourly AS (
  SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(p) AS p, avg(g) AS g, avg(pf) AS pf, avg(gf) AS gf
  FROM per_ts GROUP BY 1, 2
), bounds AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM hourly GROUP BY 1
), grid AS (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds
), j AS (
  SELECT g.dataset_id, g.ts, h.p, h.g, h.pf, h.gf FROM grid g LEFT JOIN hourly h ON g.dataset_id = h.dataset_id AND g.ts = h.hour
), f AS (
  SELECT dataset_id, ts, p AS price, p - lag(p) OVER w AS d_price, g AS scheduledGeneration,
    g - lag(g) OVER w AS d_scheduledGeneration, pf AS price_Forecast, pf - lag(pf) OVER w AS d_price_Forecast,
    gf AS scheduledGeneration_Forecast, gf - lag(gf) OVER w AS d_scheduledGeneration_Forecast,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
    row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY dataset_id) AS n
  FROM j WINDOW w AS (PARTITION BY dataset_id ORDER BY ts)
)
SELECT dataset_id, ts, [CAST(d_price AS DOUBLE), CAST(scheduledGeneration AS DOUBLE), CAST(d_scheduledGeneration AS DOUBLE), CAST(price_Forecast AS DOUBLE), CAST(d_price_Forecast AS DOUBLE), CAST(scheduledGeneration_Forecast AS DOUBLE), CAST(d_scheduledGeneration_Forecast AS DOUBLE), CAST(hour AS DOUBLE), CAST(dayofweek AS DOUBLE)] AS features FROM f WHERE d_price IS NOT NULL AND scheduledGeneration IS NOT NULL AND d_scheduledGeneration IS NOT NULL AND price_Forecast IS NOT NULL AND d_price_Forecast IS NOT NULL AND scheduledGeneration_Forecast IS NOT NULL AND d_scheduledGeneration_Forecast IS NOT NULL AND hour IS NOT NULL AND dayofweek IS NOT NULL
