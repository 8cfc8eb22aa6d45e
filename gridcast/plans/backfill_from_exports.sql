-- Hourly price and generation of the feed, and of the region's CSV export where the feed has none.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), hg_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM ev WHERE 1=1 GROUP BY dataset_id, ts
), hg_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM hg_ts GROUP BY 1, 2
), hg_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM hg_h GROUP BY 1
), hg AS (
  SELECT g.dataset_id, g.hour, h.price, h.scheduledGeneration FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM hg_b) g
  LEFT JOIN hg_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
), lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM signal_csv_lines WHERE line_no > 1
), dl AS (SELECT * FROM lines WHERE line <> ''), t AS (
  SELECT file_name, line_no, split_part(file_name, '-', 1) AS kind,
    regexp_replace(substr(file_name, instr(file_name, '-') + 1), '\.csv$', '') AS region,
    string_split(line, ',') AS parts, trim(split_part(line, ',', 1)) AS s
  FROM dl
), parsed AS (
  SELECT region,
  CASE WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?')
       THEN coalesce(try_strptime(s, '%d/%m/%Y %H:%M:%S'), try_strptime(s, '%d/%m/%Y %H:%M'))
       WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS ts,
  CASE WHEN regexp_full_match(trim(regexp_replace(trim(parts[2]), '^"(.*)"$', '\1')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(trim(regexp_replace(trim(parts[2]), '^"(.*)"$', '\1')) AS DOUBLE))
       THEN TRY_CAST(trim(regexp_replace(trim(parts[2]), '^"(.*)"$', '\1')) AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(trim(regexp_replace(trim(parts[3]), '^"(.*)"$', '\1')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(trim(regexp_replace(trim(parts[3]), '^"(.*)"$', '\1')) AS DOUBLE))
       THEN TRY_CAST(trim(regexp_replace(trim(parts[3]), '^"(.*)"$', '\1')) AS DOUBLE) END AS scheduledGeneration
  FROM t WHERE kind = 'electricity'
), xt AS (
  SELECT region, ts, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2
), xh AS (
  SELECT d.dataset_id, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration
  FROM xt JOIN datasets d ON d.kind = 'electricity' AND instr(d.name, '_') > 0 AND trim(substr(d.name, instr(d.name, '_') + 1)) = region
  GROUP BY 1, 2
)
SELECT coalesce(f.dataset_id, x.dataset_id) AS dataset_id, coalesce(f.hour, x.hour) AS hour, coalesce(f.price, x.price) AS price,
  CASE WHEN f.price IS NOT NULL THEN 'feed' WHEN x.price IS NOT NULL THEN 'export' END AS price_source,
  coalesce(f.scheduledGeneration, x.scheduledGeneration) AS scheduledGeneration,
  CASE WHEN f.scheduledGeneration IS NOT NULL THEN 'feed' WHEN x.scheduledGeneration IS NOT NULL THEN 'export' END AS generation_source
FROM hg f FULL JOIN xh x ON f.dataset_id = x.dataset_id AND f.hour = x.hour
