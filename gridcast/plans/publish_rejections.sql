-- Targeted upload batches that publishing rejects: unknown dataset, or signals not registered for it.
WITH rec AS (SELECT * FROM upload_records QUALIFY row_number() OVER (PARTITION BY batch_id, record_no ORDER BY t) = 1),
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
        FROM upload_batches b LEFT JOIN unk u USING (batch_id))
SELECT batch_id, dataset_id, status AS reason, unknown_signals FROM ver WHERE status IN ('unknown_dataset', 'unknown_signal')
