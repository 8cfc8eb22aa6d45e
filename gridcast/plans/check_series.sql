-- Fetch-cap check and price hours without regional weather, per electricity dataset.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), reg AS (SELECT dataset_id, trim(CASE WHEN instr(name, '_') > 0 THEN substr(name, instr(name, '_') + 1) END) AS region FROM datasets),
cnt AS (SELECT dataset_id, count(*) AS n_events FROM ev GROUP BY 1),
ph AS (SELECT DISTINCT e.dataset_id, date_trunc('hour', e.ts) AS hour, r.region FROM ev e LEFT JOIN reg r USING (dataset_id)
       WHERE CASE WHEN NOT isnan(e.price) THEN e.price END IS NOT NULL),
wh AS (SELECT DISTINCT r.region, date_trunc('hour', w.ts) AS hour FROM weather_events w JOIN reg r USING (dataset_id) WHERE r.region IS NOT NULL),
lack AS (SELECT ph.dataset_id, count(*) AS k FROM ph WHERE NOT EXISTS (
  SELECT 1 FROM wh WHERE wh.region = ph.region AND wh.hour = ph.hour) GROUP BY 1)
SELECT c.dataset_id, c.n_events, c.n_events > 10000 AS over_cap, CAST(coalesce(l.k, 0) AS BIGINT) AS n_hours_without_weather
FROM cnt c LEFT JOIN lack l USING (dataset_id)
