-- Published price forecasts against the hourly prices of their region, by lead time, and how often their bounds held.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), hg_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM ev WHERE 1=1 GROUP BY dataset_id, ts
), hg_h AS (SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM hg_ts GROUP BY 1, 2
), hg_b AS (SELECT dataset_id, min(hour) AS lo, max(hour) AS hi FROM hg_h GROUP BY 1
), hg AS (
  SELECT g.dataset_id, g.hour, h.price, h.scheduledGeneration FROM (SELECT dataset_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM hg_b) g
  LEFT JOIN hg_h h ON g.dataset_id = h.dataset_id AND g.hour = h.hour
), rec AS (SELECT * FROM upload_records QUALIFY row_number() OVER (PARTITION BY batch_id, record_no ORDER BY t) = 1),
ent AS (SELECT batch_id, record_no, t, sv.signal AS signal, CASE WHEN NOT isnan(sv.value) THEN sv.value END AS value
        FROM (SELECT batch_id, record_no, t, unnest(signal_values) AS sv FROM rec)),
reg AS (SELECT DISTINCT dataset_id, signal FROM dataset_signals),
unk AS (SELECT e.batch_id, list_sort(list_distinct(list(e.signal))) AS names, count(*) AS k
        FROM ent e JOIN upload_batches b USING (batch_id)
        WHERE b.dataset_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reg WHERE reg.dataset_id = b.dataset_id AND reg.signal = e.signal)
        GROUP BY 1),
ver AS (SELECT b.batch_id, b.dataset_id,
          CASE WHEN b.dataset_id IS NULL THEN 'new'
               WHEN b.dataset_id NOT IN (SELECT dataset_id FROM datasets) THEN 'unknown_dataset'
               WHEN u.k > 0 THEN 'unknown_signal' ELSE 'accepted' END AS status,
          CASE WHEN b.dataset_id IS NOT NULL AND b.dataset_id NOT IN (SELECT dataset_id FROM datasets) THEN []::VARCHAR[]
               ELSE coalesce(u.names, []::VARCHAR[]) END AS unknown_signals
        FROM upload_batches b LEFT JOIN unk u USING (batch_id)), acc AS (
  SELECT e.batch_id, v.dataset_id AS target, e.record_no, e.t, e.signal, e.value
  FROM ent e JOIN ver v USING (batch_id) WHERE v.status = 'accepted'
), f AS (
  SELECT p.target, p.t, p.value, b.submitted_ts, lo.value AS lo, hi.value AS hi,
    CASE WHEN instr(d.name, '_') > 0 THEN trim(substr(d.name, instr(d.name, '_') + 1)) END AS region
  FROM acc p JOIN upload_batches b USING (batch_id) JOIN datasets d ON d.dataset_id = p.target
  LEFT JOIN acc lo ON lo.batch_id = p.batch_id AND lo.record_no = p.record_no AND lo.signal = 'price_lower'
  LEFT JOIN acc hi ON hi.batch_id = p.batch_id AND hi.record_no = p.record_no AND hi.signal = 'price_upper'
  WHERE p.signal = 'price' AND p.value IS NOT NULL
)
SELECT f.target AS target_dataset_id, d.dataset_id,
  CAST(date_diff('hour', date_trunc('hour', f.submitted_ts), date_trunc('hour', f.t)) AS INTEGER) AS horizon,
  count(*) AS n, avg(power(f.value - h.price, 2)) AS mse, count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) AS n_bounded,
  count(*) FILTER (WHERE lo <= h.price AND h.price <= hi) AS n_inside
FROM f JOIN datasets d ON d.kind = 'electricity' AND instr(d.name, '_') > 0 AND trim(substr(d.name, instr(d.name, '_') + 1)) = f.region
JOIN hg h ON h.dataset_id = d.dataset_id AND h.hour = date_trunc('hour', f.t) AND h.price IS NOT NULL
GROUP BY ALL
