-- Signals with at least one non-missing value per dataset, and the number of events carrying them.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), evw AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), delivered AS (
  SELECT * FROM (
    SELECT dataset_id, 'periodType' AS signal, count(periodType) AS n_values FROM ev GROUP BY 1
    UNION ALL SELECT dataset_id, 'price', count(CASE WHEN NOT isnan(price) THEN price END) FROM ev GROUP BY 1
    UNION ALL SELECT dataset_id, 'scheduledGeneration', count(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) FROM ev GROUP BY 1
    UNION ALL SELECT dataset_id, 'description', count(description) FROM evw GROUP BY 1
    UNION ALL SELECT dataset_id, 'temperature', count(CASE WHEN NOT isnan(temperature) THEN temperature END) FROM evw GROUP BY 1 UNION ALL SELECT dataset_id, 'rainProb', count(CASE WHEN NOT isnan(rainProb) THEN rainProb END) FROM evw GROUP BY 1 UNION ALL SELECT dataset_id, 'windSpeed', count(CASE WHEN NOT isnan(windSpeed) THEN windSpeed END) FROM evw GROUP BY 1 UNION ALL SELECT dataset_id, 'windDirection', count(CASE WHEN NOT isnan(windDirection) THEN windDirection END) FROM evw GROUP BY 1 UNION ALL SELECT dataset_id, 'cloudCover', count(CASE WHEN NOT isnan(cloudCover) THEN cloudCover END) FROM evw GROUP BY 1 UNION ALL SELECT dataset_id, 'pressure', count(CASE WHEN NOT isnan(pressure) THEN pressure END) FROM evw GROUP BY 1
  ) WHERE n_values > 0
)
SELECT dataset_id, signal, CAST(n_values AS BIGINT) AS n_values FROM delivered
