-- Calendar parts of each distinct event timestamp; Monday is day 0.
SELECT ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
  CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek, CAST(dayofyear(ts) AS INTEGER) AS dayofyear,
  (month(ts) % 3 = 0 AND CAST(ts AS DATE) = last_day(ts)) AS is_quarter_end, CAST(hour(ts) AS INTEGER) AS hour
FROM (SELECT DISTINCT ts FROM market_events)
