WITH l AS (SELECT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, sls_sales
           FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
f AS (SELECT sls_cust_id, min(m) AS first_m FROM l GROUP BY 1)
SELECT l.m AS order_month,
       count(DISTINCT l.sls_cust_id) FILTER (WHERE l.m = f.first_m) AS new_customers,
       coalesce(sum(l.sls_sales) FILTER (WHERE l.m = f.first_m), 0) AS new_revenue,
       count(DISTINCT l.sls_cust_id) FILTER (WHERE l.m > f.first_m) AS returning_customers,
       coalesce(sum(l.sls_sales) FILTER (WHERE l.m > f.first_m), 0) AS returning_revenue
FROM l JOIN f USING (sls_cust_id) GROUP BY 1
