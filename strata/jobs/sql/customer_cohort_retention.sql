WITH cm AS (SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
            FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
f AS (SELECT sls_cust_id, min(m) AS cohort_month FROM cm GROUP BY 1),
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, cm.m) AS INTEGER) AS month_offset,
             count(*) AS active_customers
      FROM cm JOIN f USING (sls_cust_id) GROUP BY 1, 2),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, a.month_offset, z.cohort_size, a.active_customers,
       CAST(round(CAST(a.active_customers AS DECIMAL(38,6)) * 100 / z.cohort_size, 2) AS DOUBLE) AS retention_pct
FROM a JOIN z USING (cohort_month)
