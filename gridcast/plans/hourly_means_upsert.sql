-- One row per dataset and occupied hour: mean over distinct timestamps of per-timestamp mean price, distinct events.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), per_ts AS (SELECT dataset_id, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS p, count(*) AS k FROM ev GROUP BY 1, 2)
SELECT dataset_id, date_trunc('hour', ts) AS hour, avg(p) AS price, CAST(sum(k) AS BIGINT) AS n_events FROM per_ts GROUP BY 1, 2
