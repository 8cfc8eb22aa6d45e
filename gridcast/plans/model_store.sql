-- The one-feature price lines per dataset and horizon, as saved to and reloaded from the model table under the name 'linear_1'.
SELECT 'linear_1' AS model, dataset_id, horizon, n_train, intercept, slope FROM (
WITH ev AS (
  SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1
), per_ts AS (
  SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS p FROM ev GROUP BY 1, 2
), hourly AS (
  SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(p) AS p FROM per_ts GROUP BY 1, 2
), bounds AS (
  SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM hourly GROUP BY 1
), grid AS (
  SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds
), f AS (
  SELECT g.dataset_id, g.ts, h.p,
    row_number() OVER (PARTITION BY g.dataset_id ORDER BY g.ts) - 1 AS pos,
    count(*) OVER (PARTITION BY g.dataset_id) AS n
  FROM grid g LEFT JOIN hourly h ON g.dataset_id = h.dataset_id AND g.ts = h.hour
), pairs AS (
  SELECT o.dataset_id, hz.horizon, o.p AS x, l.p AS y, o.pos, o.n,
    floor((o.n - 2) * 19 / 20.0) AS b, o.n - 2 AS m
  FROM f o CROSS JOIN (SELECT range AS horizon FROM range(1, 25)) hz
  JOIN f l ON l.dataset_id = o.dataset_id AND l.pos = o.pos + hz.horizon
  WHERE o.p IS NOT NULL AND l.p IS NOT NULL
), fit AS (
  SELECT dataset_id, horizon, count(*) AS n_train,
    CASE WHEN var_pop(x) = 0 THEN 0 ELSE covar_pop(y, x) / var_pop(x) END AS slope,
    avg(x) AS ax, avg(y) AS ay
  FROM pairs WHERE pos + horizon < b GROUP BY 1, 2
), models AS (
  SELECT dataset_id, horizon, n_train,
    CASE WHEN n_train >= 2 THEN slope END AS slope,
    CASE WHEN n_train >= 2 THEN ay - slope * ax END AS intercept
  FROM fit
), test AS (
  SELECT p.dataset_id, p.horizon, count(*) AS n_test,
    avg(power(m.intercept + m.slope * p.x - p.y, 2)) AS test_mse
  FROM pairs p LEFT JOIN models m ON m.dataset_id = p.dataset_id AND m.horizon = p.horizon
  WHERE p.pos >= p.b + 1 AND p.pos + p.horizon < p.m GROUP BY 1, 2
), frame AS (
  SELECT DISTINCT dataset_id, CAST(hz.range AS INTEGER) AS horizon FROM f CROSS JOIN range(1, 25) hz
)
SELECT fr.dataset_id, fr.horizon,
  CAST(coalesce(m.n_train, 0) AS BIGINT) AS n_train, CAST(coalesce(t.n_test, 0) AS BIGINT) AS n_test,
  m.intercept, m.slope, CASE WHEN m.n_train >= 2 THEN t.test_mse END AS test_mse
FROM frame fr
LEFT JOIN models m ON m.dataset_id = fr.dataset_id AND m.horizon = fr.horizon
LEFT JOIN test t ON t.dataset_id = fr.dataset_id AND t.horizon = fr.horizon
) s
