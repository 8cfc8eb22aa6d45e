-- Hourly generation with inner and trailing gaps filled by the Lagrange cubic through a local four-point window.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), hg_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM ev WHERE 1=1 GROUP BY dataset_id, ts
), hg_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(scheduledGeneration) AS scheduledGeneration FROM hg_ts GROUP BY 1, 2
), hg_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM hg_h GROUP BY 1
), hg AS (
  SELECT g.dataset_id, g.hour, h.scheduledGeneration FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM hg_b) g
  LEFT JOIN hg_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
),
g AS (
  SELECT dataset_id, hour, scheduledGeneration AS value,
    row_number() OVER (PARTITION BY dataset_id ORDER BY hour) - 1 AS pos,
    count(scheduledGeneration) OVER (PARTITION BY dataset_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l,
    count(scheduledGeneration) OVER (PARTITION BY dataset_id) AS k
  FROM hg
), v AS (
  SELECT dataset_id, pos, value, row_number() OVER (PARTITION BY dataset_id ORDER BY pos) AS idx FROM g WHERE value IS NOT NULL
), gs AS (
  SELECT g.*, CASE WHEN k >= 4 THEN greatest(1, least(l - 1, k - 3)) ELSE 1 END AS s FROM g WHERE value IS NULL AND l >= 1
), pts AS (
  SELECT gs.dataset_id, gs.hour, gs.pos AS x, list(v.pos ORDER BY v.idx) AS t, list(v.value ORDER BY v.idx) AS y
  FROM gs JOIN v ON v.dataset_id = gs.dataset_id AND v.idx BETWEEN gs.s AND gs.s + 3
  GROUP BY gs.dataset_id, gs.hour, gs.pos
), lag AS (
  SELECT dataset_id, hour,
    list_sum(list_transform(range(1, len(t) + 1), lambda i:
      y[i] * list_product(list_transform(list_filter(range(1, len(t) + 1), lambda jj: jj != i), lambda jj: (x - t[jj]) * 1.0 / (t[i] - t[jj])))
    )) AS filled
  FROM pts
)
SELECT g.dataset_id, g.hour, g.value, coalesce(g.value, lag.filled) AS filled
FROM g LEFT JOIN lag ON lag.dataset_id = g.dataset_id AND lag.hour = g.hour
