-- Stored rows, distinct events and repeated rows per feed and dataset.
SELECT source, dataset_id, n_rows, n_events, n_rows - n_events AS n_repeated FROM (
  SELECT 'market' AS source, dataset_id, count(*) AS n_rows, count(DISTINCT event_id) AS n_events FROM market_events GROUP BY 2
  UNION ALL
  SELECT 'weather', dataset_id, count(*), count(DISTINCT event_id) FROM weather_events GROUP BY 2
)
