-- Events whose periodType is exactly 'Forecast', values named with the variant suffix.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1)
SELECT event_id, dataset_id, ts, CASE WHEN NOT isnan(price) THEN price END AS price_Forecast, CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END AS scheduledGeneration_Forecast
FROM ev WHERE periodType = 'Forecast'
