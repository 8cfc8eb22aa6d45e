-- Every version of each hourly mean price: at each arrival, the mean over all events of the hour that had arrived.
WITH ev AS (
  SELECT *, date_trunc('hour', ts) AS hour FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1
), v AS (
  SELECT DISTINCT dataset_id, hour, ingested_ts AS known_from FROM ev
), per_ts AS (
  SELECT v.dataset_id, v.hour, v.known_from, ev.ts, avg(CASE WHEN NOT isnan(ev.price) THEN ev.price END) AS price, count(*) AS n
  FROM v JOIN ev ON ev.dataset_id = v.dataset_id AND ev.hour = v.hour AND ev.ingested_ts <= v.known_from GROUP BY ALL
)
SELECT dataset_id, hour, known_from, lead(known_from) OVER (PARTITION BY dataset_id, hour ORDER BY known_from) AS known_to,
  avg(price) AS price, CAST(sum(n) AS BIGINT) AS n_events
FROM per_ts GROUP BY dataset_id, hour, known_from
