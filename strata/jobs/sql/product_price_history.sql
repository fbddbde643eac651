WITH h AS (SELECT prd_id, prd_key, prd_start_dt, prd_cost,
                  lag(prd_cost) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS LAST) AS previous_cost
           FROM silver_products)
SELECT prd_id, prd_key, prd_start_dt, prd_cost, previous_cost, prd_cost - previous_cost AS cost_change,
       CASE WHEN previous_cost <> 0 THEN CAST(round(CAST(prd_cost - previous_cost AS DECIMAL(38,6)) * 100 / previous_cost, 2) AS DOUBLE) END AS change_pct
FROM h
