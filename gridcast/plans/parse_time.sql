-- The time text of every CSV export line, parsed day first (d/m/yyyy H:MM[:SS]) or as yyyy-mm-dd HH:MM:SS.
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM signal_csv_lines WHERE line_no > 1
), dl AS (SELECT * FROM lines WHERE line <> ''), r AS (SELECT file_name, line_no, split_part(line, ',', 1) AS raw FROM dl),
t AS (SELECT *, trim(raw) AS s FROM r)
SELECT file_name, line_no, raw,
  CASE WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?')
       THEN coalesce(try_strptime(s, '%d/%m/%Y %H:%M:%S'), try_strptime(s, '%d/%m/%Y %H:%M'))
       WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS ts
FROM t
