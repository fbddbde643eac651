WITH s AS (SELECT sls_prd_key, min(sls_order_dt) AS first_sale, max(sls_order_dt) AS last_sale, count(*) AS lines,
                  sum(sls_sales) AS revenue
           FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1),
p AS (SELECT prd_key_clean, min(prd_start_dt) AS catalogue_start FROM silver_products GROUP BY 1)
SELECT s.sls_prd_key, first_sale, last_sale, CAST(last_sale - first_sale + 1 AS INTEGER) AS active_days, lines, revenue,
       p.catalogue_start
FROM s LEFT JOIN p ON p.prd_key_clean = s.sls_prd_key
