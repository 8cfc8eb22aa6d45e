-- Holiday rows whose trimmed, upper-cased region code is none of NSW, QLD, SA, VIC or ALL.
SELECT region, holiday_date, name FROM holidays
WHERE region IS NULL OR upper(trim(region)) NOT IN ('NSW', 'QLD', 'SA', 'VIC', 'ALL')
