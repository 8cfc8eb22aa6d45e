-- Pearson correlation of every pair of the eight joined regional hourly columns, pairwise complete.
WITH ev AS (SELECT * FROM market_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts) = 1), rg_ds AS (SELECT d.dataset_id, m.region FROM datasets d JOIN (VALUES ('electricity_NSW', 'NSW'), ('electricity_QLD', 'QLD'), ('electricity_SA', 'SA'), ('electricity_VIC', 'VIC')) m(name, region) ON d.name = m.name
), rg_ev AS (SELECT e.*, r.region FROM ev e JOIN rg_ds r USING (dataset_id)
), rg_ts AS (SELECT region, ts, avg(CASE WHEN NOT isnan(price) THEN price END) AS price, avg(CASE WHEN NOT isnan(scheduledGeneration) THEN scheduledGeneration END) AS scheduledGeneration FROM rg_ev WHERE 1=1 GROUP BY region, ts
), rg_h AS (SELECT region, date_trunc('hour', ts) AS hour, avg(price) AS price, avg(scheduledGeneration) AS scheduledGeneration FROM rg_ts GROUP BY 1, 2
), rg_b AS (SELECT region, min(hour) AS lo, max(hour) AS hi FROM rg_h GROUP BY 1
), rg AS (
  SELECT g.region, g.hour, h.price, h.scheduledGeneration FROM (SELECT region, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM rg_b) g
  LEFT JOIN rg_h h ON g.region = h.region AND g.hour = h.hour
),
w AS (SELECT hour AS ts, max(CASE WHEN region = 'NSW' THEN price END) AS price_NSW, max(CASE WHEN region = 'NSW' THEN scheduledGeneration END) AS scheduledGeneration_NSW, max(CASE WHEN region = 'QLD' THEN price END) AS price_QLD, max(CASE WHEN region = 'QLD' THEN scheduledGeneration END) AS scheduledGeneration_QLD, max(CASE WHEN region = 'SA' THEN price END) AS price_SA, max(CASE WHEN region = 'SA' THEN scheduledGeneration END) AS scheduledGeneration_SA, max(CASE WHEN region = 'VIC' THEN price END) AS price_VIC, max(CASE WHEN region = 'VIC' THEN scheduledGeneration END) AS scheduledGeneration_VIC FROM rg GROUP BY hour HAVING max(CASE WHEN region = 'NSW' THEN 1 END) IS NOT NULL)
SELECT 'price_NSW' AS col_a, 'price_QLD' AS col_b, CAST(regr_count(price_QLD, price_NSW) AS BIGINT) AS n, CASE WHEN regr_count(price_QLD, price_NSW) >= 2 AND regr_sxx(price_QLD, price_NSW) > 0 AND regr_syy(price_QLD, price_NSW) > 0 THEN regr_sxy(price_QLD, price_NSW) / sqrt(regr_sxx(price_QLD, price_NSW) * regr_syy(price_QLD, price_NSW)) END AS corr FROM w UNION ALL SELECT 'price_NSW' AS col_a, 'price_SA' AS col_b, CAST(regr_count(price_SA, price_NSW) AS BIGINT) AS n, CASE WHEN regr_count(price_SA, price_NSW) >= 2 AND regr_sxx(price_SA, price_NSW) > 0 AND regr_syy(price_SA, price_NSW) > 0 THEN regr_sxy(price_SA, price_NSW) / sqrt(regr_sxx(price_SA, price_NSW) * regr_syy(price_SA, price_NSW)) END AS corr FROM w UNION ALL SELECT 'price_NSW' AS col_a, 'price_VIC' AS col_b, CAST(regr_count(price_VIC, price_NSW) AS BIGINT) AS n, CASE WHEN regr_count(price_VIC, price_NSW) >= 2 AND regr_sxx(price_VIC, price_NSW) > 0 AND regr_syy(price_VIC, price_NSW) > 0 THEN regr_sxy(price_VIC, price_NSW) / sqrt(regr_sxx(price_VIC, price_NSW) * regr_syy(price_VIC, price_NSW)) END AS corr FROM w UNION ALL SELECT 'price_NSW' AS col_a, 'scheduledGeneration_NSW' AS col_b, CAST(regr_count(scheduledGeneration_NSW, price_NSW) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_NSW, price_NSW) >= 2 AND regr_sxx(scheduledGeneration_NSW, price_NSW) > 0 AND regr_syy(scheduledGeneration_NSW, price_NSW) > 0 THEN regr_sxy(scheduledGeneration_NSW, price_NSW) / sqrt(regr_sxx(scheduledGeneration_NSW, price_NSW) * regr_syy(scheduledGeneration_NSW, price_NSW)) END AS corr FROM w UNION ALL SELECT 'price_NSW' AS col_a, 'scheduledGeneration_QLD' AS col_b, CAST(regr_count(scheduledGeneration_QLD, price_NSW) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_QLD, price_NSW) >= 2 AND regr_sxx(scheduledGeneration_QLD, price_NSW) > 0 AND regr_syy(scheduledGeneration_QLD, price_NSW) > 0 THEN regr_sxy(scheduledGeneration_QLD, price_NSW) / sqrt(regr_sxx(scheduledGeneration_QLD, price_NSW) * regr_syy(scheduledGeneration_QLD, price_NSW)) END AS corr FROM w UNION ALL SELECT 'price_NSW' AS col_a, 'scheduledGeneration_SA' AS col_b, CAST(regr_count(scheduledGeneration_SA, price_NSW) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_SA, price_NSW) >= 2 AND regr_sxx(scheduledGeneration_SA, price_NSW) > 0 AND regr_syy(scheduledGeneration_SA, price_NSW) > 0 THEN regr_sxy(scheduledGeneration_SA, price_NSW) / sqrt(regr_sxx(scheduledGeneration_SA, price_NSW) * regr_syy(scheduledGeneration_SA, price_NSW)) END AS corr FROM w UNION ALL SELECT 'price_NSW' AS col_a, 'scheduledGeneration_VIC' AS col_b, CAST(regr_count(scheduledGeneration_VIC, price_NSW) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_VIC, price_NSW) >= 2 AND regr_sxx(scheduledGeneration_VIC, price_NSW) > 0 AND regr_syy(scheduledGeneration_VIC, price_NSW) > 0 THEN regr_sxy(scheduledGeneration_VIC, price_NSW) / sqrt(regr_sxx(scheduledGeneration_VIC, price_NSW) * regr_syy(scheduledGeneration_VIC, price_NSW)) END AS corr FROM w UNION ALL SELECT 'price_QLD' AS col_a, 'price_SA' AS col_b, CAST(regr_count(price_SA, price_QLD) AS BIGINT) AS n, CASE WHEN regr_count(price_SA, price_QLD) >= 2 AND regr_sxx(price_SA, price_QLD) > 0 AND regr_syy(price_SA, price_QLD) > 0 THEN regr_sxy(price_SA, price_QLD) / sqrt(regr_sxx(price_SA, price_QLD) * regr_syy(price_SA, price_QLD)) END AS corr FROM w UNION ALL SELECT 'price_QLD' AS col_a, 'price_VIC' AS col_b, CAST(regr_count(price_VIC, price_QLD) AS BIGINT) AS n, CASE WHEN regr_count(price_VIC, price_QLD) >= 2 AND regr_sxx(price_VIC, price_QLD) > 0 AND regr_syy(price_VIC, price_QLD) > 0 THEN regr_sxy(price_VIC, price_QLD) / sqrt(regr_sxx(price_VIC, price_QLD) * regr_syy(price_VIC, price_QLD)) END AS corr FROM w UNION ALL SELECT 'price_QLD' AS col_a, 'scheduledGeneration_NSW' AS col_b, CAST(regr_count(scheduledGeneration_NSW, price_QLD) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_NSW, price_QLD) >= 2 AND regr_sxx(scheduledGeneration_NSW, price_QLD) > 0 AND regr_syy(scheduledGeneration_NSW, price_QLD) > 0 THEN regr_sxy(scheduledGeneration_NSW, price_QLD) / sqrt(regr_sxx(scheduledGeneration_NSW, price_QLD) * regr_syy(scheduledGeneration_NSW, price_QLD)) END AS corr FROM w UNION ALL SELECT 'price_QLD' AS col_a, 'scheduledGeneration_QLD' AS col_b, CAST(regr_count(scheduledGeneration_QLD, price_QLD) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_QLD, price_QLD) >= 2 AND regr_sxx(scheduledGeneration_QLD, price_QLD) > 0 AND regr_syy(scheduledGeneration_QLD, price_QLD) > 0 THEN regr_sxy(scheduledGeneration_QLD, price_QLD) / sqrt(regr_sxx(scheduledGeneration_QLD, price_QLD) * regr_syy(scheduledGeneration_QLD, price_QLD)) END AS corr FROM w UNION ALL SELECT 'price_QLD' AS col_a, 'scheduledGeneration_SA' AS col_b, CAST(regr_count(scheduledGeneration_SA, price_QLD) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_SA, price_QLD) >= 2 AND regr_sxx(scheduledGeneration_SA, price_QLD) > 0 AND regr_syy(scheduledGeneration_SA, price_QLD) > 0 THEN regr_sxy(scheduledGeneration_SA, price_QLD) / sqrt(regr_sxx(scheduledGeneration_SA, price_QLD) * regr_syy(scheduledGeneration_SA, price_QLD)) END AS corr FROM w UNION ALL SELECT 'price_QLD' AS col_a, 'scheduledGeneration_VIC' AS col_b, CAST(regr_count(scheduledGeneration_VIC, price_QLD) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_VIC, price_QLD) >= 2 AND regr_sxx(scheduledGeneration_VIC, price_QLD) > 0 AND regr_syy(scheduledGeneration_VIC, price_QLD) > 0 THEN regr_sxy(scheduledGeneration_VIC, price_QLD) / sqrt(regr_sxx(scheduledGeneration_VIC, price_QLD) * regr_syy(scheduledGeneration_VIC, price_QLD)) END AS corr FROM w UNION ALL SELECT 'price_SA' AS col_a, 'price_VIC' AS col_b, CAST(regr_count(price_VIC, price_SA) AS BIGINT) AS n, CASE WHEN regr_count(price_VIC, price_SA) >= 2 AND regr_sxx(price_VIC, price_SA) > 0 AND regr_syy(price_VIC, price_SA) > 0 THEN regr_sxy(price_VIC, price_SA) / sqrt(regr_sxx(price_VIC, price_SA) * regr_syy(price_VIC, price_SA)) END AS corr FROM w UNION ALL SELECT 'price_SA' AS col_a, 'scheduledGeneration_NSW' AS col_b, CAST(regr_count(scheduledGeneration_NSW, price_SA) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_NSW, price_SA) >= 2 AND regr_sxx(scheduledGeneration_NSW, price_SA) > 0 AND regr_syy(scheduledGeneration_NSW, price_SA) > 0 THEN regr_sxy(scheduledGeneration_NSW, price_SA) / sqrt(regr_sxx(scheduledGeneration_NSW, price_SA) * regr_syy(scheduledGeneration_NSW, price_SA)) END AS corr FROM w UNION ALL SELECT 'price_SA' AS col_a, 'scheduledGeneration_QLD' AS col_b, CAST(regr_count(scheduledGeneration_QLD, price_SA) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_QLD, price_SA) >= 2 AND regr_sxx(scheduledGeneration_QLD, price_SA) > 0 AND regr_syy(scheduledGeneration_QLD, price_SA) > 0 THEN regr_sxy(scheduledGeneration_QLD, price_SA) / sqrt(regr_sxx(scheduledGeneration_QLD, price_SA) * regr_syy(scheduledGeneration_QLD, price_SA)) END AS corr FROM w UNION ALL SELECT 'price_SA' AS col_a, 'scheduledGeneration_SA' AS col_b, CAST(regr_count(scheduledGeneration_SA, price_SA) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_SA, price_SA) >= 2 AND regr_sxx(scheduledGeneration_SA, price_SA) > 0 AND regr_syy(scheduledGeneration_SA, price_SA) > 0 THEN regr_sxy(scheduledGeneration_SA, price_SA) / sqrt(regr_sxx(scheduledGeneration_SA, price_SA) * regr_syy(scheduledGeneration_SA, price_SA)) END AS corr FROM w UNION ALL SELECT 'price_SA' AS col_a, 'scheduledGeneration_VIC' AS col_b, CAST(regr_count(scheduledGeneration_VIC, price_SA) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_VIC, price_SA) >= 2 AND regr_sxx(scheduledGeneration_VIC, price_SA) > 0 AND regr_syy(scheduledGeneration_VIC, price_SA) > 0 THEN regr_sxy(scheduledGeneration_VIC, price_SA) / sqrt(regr_sxx(scheduledGeneration_VIC, price_SA) * regr_syy(scheduledGeneration_VIC, price_SA)) END AS corr FROM w UNION ALL SELECT 'price_VIC' AS col_a, 'scheduledGeneration_NSW' AS col_b, CAST(regr_count(scheduledGeneration_NSW, price_VIC) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_NSW, price_VIC) >= 2 AND regr_sxx(scheduledGeneration_NSW, price_VIC) > 0 AND regr_syy(scheduledGeneration_NSW, price_VIC) > 0 THEN regr_sxy(scheduledGeneration_NSW, price_VIC) / sqrt(regr_sxx(scheduledGeneration_NSW, price_VIC) * regr_syy(scheduledGeneration_NSW, price_VIC)) END AS corr FROM w UNION ALL SELECT 'price_VIC' AS col_a, 'scheduledGeneration_QLD' AS col_b, CAST(regr_count(scheduledGeneration_QLD, price_VIC) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_QLD, price_VIC) >= 2 AND regr_sxx(scheduledGeneration_QLD, price_VIC) > 0 AND regr_syy(scheduledGeneration_QLD, price_VIC) > 0 THEN regr_sxy(scheduledGeneration_QLD, price_VIC) / sqrt(regr_sxx(scheduledGeneration_QLD, price_VIC) * regr_syy(scheduledGeneration_QLD, price_VIC)) END AS corr FROM w UNION ALL SELECT 'price_VIC' AS col_a, 'scheduledGeneration_SA' AS col_b, CAST(regr_count(scheduledGeneration_SA, price_VIC) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_SA, price_VIC) >= 2 AND regr_sxx(scheduledGeneration_SA, price_VIC) > 0 AND regr_syy(scheduledGeneration_SA, price_VIC) > 0 THEN regr_sxy(scheduledGeneration_SA, price_VIC) / sqrt(regr_sxx(scheduledGeneration_SA, price_VIC) * regr_syy(scheduledGeneration_SA, price_VIC)) END AS corr FROM w UNION ALL SELECT 'price_VIC' AS col_a, 'scheduledGeneration_VIC' AS col_b, CAST(regr_count(scheduledGeneration_VIC, price_VIC) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_VIC, price_VIC) >= 2 AND regr_sxx(scheduledGeneration_VIC, price_VIC) > 0 AND regr_syy(scheduledGeneration_VIC, price_VIC) > 0 THEN regr_sxy(scheduledGeneration_VIC, price_VIC) / sqrt(regr_sxx(scheduledGeneration_VIC, price_VIC) * regr_syy(scheduledGeneration_VIC, price_VIC)) END AS corr FROM w UNION ALL SELECT 'scheduledGeneration_NSW' AS col_a, 'scheduledGeneration_QLD' AS col_b, CAST(regr_count(scheduledGeneration_QLD, scheduledGeneration_NSW) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_QLD, scheduledGeneration_NSW) >= 2 AND regr_sxx(scheduledGeneration_QLD, scheduledGeneration_NSW) > 0 AND regr_syy(scheduledGeneration_QLD, scheduledGeneration_NSW) > 0 THEN regr_sxy(scheduledGeneration_QLD, scheduledGeneration_NSW) / sqrt(regr_sxx(scheduledGeneration_QLD, scheduledGeneration_NSW) * regr_syy(scheduledGeneration_QLD, scheduledGeneration_NSW)) END AS corr FROM w UNION ALL SELECT 'scheduledGeneration_NSW' AS col_a, 'scheduledGeneration_SA' AS col_b, CAST(regr_count(scheduledGeneration_SA, scheduledGeneration_NSW) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_SA, scheduledGeneration_NSW) >= 2 AND regr_sxx(scheduledGeneration_SA, scheduledGeneration_NSW) > 0 AND regr_syy(scheduledGeneration_SA, scheduledGeneration_NSW) > 0 THEN regr_sxy(scheduledGeneration_SA, scheduledGeneration_NSW) / sqrt(regr_sxx(scheduledGeneration_SA, scheduledGeneration_NSW) * regr_syy(scheduledGeneration_SA, scheduledGeneration_NSW)) END AS corr FROM w UNION ALL SELECT 'scheduledGeneration_NSW' AS col_a, 'scheduledGeneration_VIC' AS col_b, CAST(regr_count(scheduledGeneration_VIC, scheduledGeneration_NSW) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_VIC, scheduledGeneration_NSW) >= 2 AND regr_sxx(scheduledGeneration_VIC, scheduledGeneration_NSW) > 0 AND regr_syy(scheduledGeneration_VIC, scheduledGeneration_NSW) > 0 THEN regr_sxy(scheduledGeneration_VIC, scheduledGeneration_NSW) / sqrt(regr_sxx(scheduledGeneration_VIC, scheduledGeneration_NSW) * regr_syy(scheduledGeneration_VIC, scheduledGeneration_NSW)) END AS corr FROM w UNION ALL SELECT 'scheduledGeneration_QLD' AS col_a, 'scheduledGeneration_SA' AS col_b, CAST(regr_count(scheduledGeneration_SA, scheduledGeneration_QLD) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_SA, scheduledGeneration_QLD) >= 2 AND regr_sxx(scheduledGeneration_SA, scheduledGeneration_QLD) > 0 AND regr_syy(scheduledGeneration_SA, scheduledGeneration_QLD) > 0 THEN regr_sxy(scheduledGeneration_SA, scheduledGeneration_QLD) / sqrt(regr_sxx(scheduledGeneration_SA, scheduledGeneration_QLD) * regr_syy(scheduledGeneration_SA, scheduledGeneration_QLD)) END AS corr FROM w UNION ALL SELECT 'scheduledGeneration_QLD' AS col_a, 'scheduledGeneration_VIC' AS col_b, CAST(regr_count(scheduledGeneration_VIC, scheduledGeneration_QLD) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_VIC, scheduledGeneration_QLD) >= 2 AND regr_sxx(scheduledGeneration_VIC, scheduledGeneration_QLD) > 0 AND regr_syy(scheduledGeneration_VIC, scheduledGeneration_QLD) > 0 THEN regr_sxy(scheduledGeneration_VIC, scheduledGeneration_QLD) / sqrt(regr_sxx(scheduledGeneration_VIC, scheduledGeneration_QLD) * regr_syy(scheduledGeneration_VIC, scheduledGeneration_QLD)) END AS corr FROM w UNION ALL SELECT 'scheduledGeneration_SA' AS col_a, 'scheduledGeneration_VIC' AS col_b, CAST(regr_count(scheduledGeneration_VIC, scheduledGeneration_SA) AS BIGINT) AS n, CASE WHEN regr_count(scheduledGeneration_VIC, scheduledGeneration_SA) >= 2 AND regr_sxx(scheduledGeneration_VIC, scheduledGeneration_SA) > 0 AND regr_syy(scheduledGeneration_VIC, scheduledGeneration_SA) > 0 THEN regr_sxy(scheduledGeneration_VIC, scheduledGeneration_SA) / sqrt(regr_sxx(scheduledGeneration_VIC, scheduledGeneration_SA) * regr_syy(scheduledGeneration_VIC, scheduledGeneration_SA)) END AS corr FROM w
