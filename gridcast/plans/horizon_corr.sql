-- Correlation of each feature at i with the price at i+h over fitting pairs in [0, b), per dataset and horizon.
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
), fp AS (
  SELECT o.dataset_id, CAST(h.range AS INTEGER) AS horizon, CAST(o.d_price AS DOUBLE) AS d_price, CAST(o.scheduledGeneration AS DOUBLE) AS scheduledGeneration, CAST(o.d_scheduledGeneration AS DOUBLE) AS d_scheduledGeneration, CAST(o.price_Forecast AS DOUBLE) AS price_Forecast, CAST(o.d_price_Forecast AS DOUBLE) AS d_price_Forecast, CAST(o.scheduledGeneration_Forecast AS DOUBLE) AS scheduledGeneration_Forecast, CAST(o.d_scheduledGeneration_Forecast AS DOUBLE) AS d_scheduledGeneration_Forecast, CAST(o.hour AS DOUBLE) AS hour, CAST(o.dayofweek AS DOUBLE) AS dayofweek, l.price AS y
  FROM f o CROSS JOIN range(1, 25) h JOIN f l ON l.dataset_id = o.dataset_id AND l.pos = o.pos + h.range
  WHERE o.pos + h.range < floor((o.n - 2) * 19 / 20.0)
), hc AS (
  SELECT dataset_id, horizon, 'd_price' AS feature, regr_count(y, d_price) AS n, CASE WHEN regr_count(y, d_price) >= 2 AND regr_sxx(y, d_price) > 0 AND regr_syy(y, d_price) > 0 THEN regr_sxy(y, d_price) / sqrt(regr_sxx(y, d_price) * regr_syy(y, d_price)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'scheduledGeneration' AS feature, regr_count(y, scheduledGeneration) AS n, CASE WHEN regr_count(y, scheduledGeneration) >= 2 AND regr_sxx(y, scheduledGeneration) > 0 AND regr_syy(y, scheduledGeneration) > 0 THEN regr_sxy(y, scheduledGeneration) / sqrt(regr_sxx(y, scheduledGeneration) * regr_syy(y, scheduledGeneration)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'd_scheduledGeneration' AS feature, regr_count(y, d_scheduledGeneration) AS n, CASE WHEN regr_count(y, d_scheduledGeneration) >= 2 AND regr_sxx(y, d_scheduledGeneration) > 0 AND regr_syy(y, d_scheduledGeneration) > 0 THEN regr_sxy(y, d_scheduledGeneration) / sqrt(regr_sxx(y, d_scheduledGeneration) * regr_syy(y, d_scheduledGeneration)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'price_Forecast' AS feature, regr_count(y, price_Forecast) AS n, CASE WHEN regr_count(y, price_Forecast) >= 2 AND regr_sxx(y, price_Forecast) > 0 AND regr_syy(y, price_Forecast) > 0 THEN regr_sxy(y, price_Forecast) / sqrt(regr_sxx(y, price_Forecast) * regr_syy(y, price_Forecast)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'd_price_Forecast' AS feature, regr_count(y, d_price_Forecast) AS n, CASE WHEN regr_count(y, d_price_Forecast) >= 2 AND regr_sxx(y, d_price_Forecast) > 0 AND regr_syy(y, d_price_Forecast) > 0 THEN regr_sxy(y, d_price_Forecast) / sqrt(regr_sxx(y, d_price_Forecast) * regr_syy(y, d_price_Forecast)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'scheduledGeneration_Forecast' AS feature, regr_count(y, scheduledGeneration_Forecast) AS n, CASE WHEN regr_count(y, scheduledGeneration_Forecast) >= 2 AND regr_sxx(y, scheduledGeneration_Forecast) > 0 AND regr_syy(y, scheduledGeneration_Forecast) > 0 THEN regr_sxy(y, scheduledGeneration_Forecast) / sqrt(regr_sxx(y, scheduledGeneration_Forecast) * regr_syy(y, scheduledGeneration_Forecast)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'd_scheduledGeneration_Forecast' AS feature, regr_count(y, d_scheduledGeneration_Forecast) AS n, CASE WHEN regr_count(y, d_scheduledGeneration_Forecast) >= 2 AND regr_sxx(y, d_scheduledGeneration_Forecast) > 0 AND regr_syy(y, d_scheduledGeneration_Forecast) > 0 THEN regr_sxy(y, d_scheduledGeneration_Forecast) / sqrt(regr_sxx(y, d_scheduledGeneration_Forecast) * regr_syy(y, d_scheduledGeneration_Forecast)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'hour' AS feature, regr_count(y, hour) AS n, CASE WHEN regr_count(y, hour) >= 2 AND regr_sxx(y, hour) > 0 AND regr_syy(y, hour) > 0 THEN regr_sxy(y, hour) / sqrt(regr_sxx(y, hour) * regr_syy(y, hour)) END AS corr FROM fp GROUP BY 1, 2 UNION ALL SELECT dataset_id, horizon, 'dayofweek' AS feature, regr_count(y, dayofweek) AS n, CASE WHEN regr_count(y, dayofweek) >= 2 AND regr_sxx(y, dayofweek) > 0 AND regr_syy(y, dayofweek) > 0 THEN regr_sxy(y, dayofweek) / sqrt(regr_sxx(y, dayofweek) * regr_syy(y, dayofweek)) END AS corr FROM fp GROUP BY 1, 2
)
SELECT dataset_id, horizon, feature, CAST(n AS BIGINT) AS n, corr FROM hc
