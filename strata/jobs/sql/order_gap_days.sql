WITH d AS (SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales
           WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
g AS (SELECT *, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap FROM d)
SELECT sls_cust_id, count(*) AS order_days, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(arg_max(gap, sls_order_dt) AS INTEGER) AS last_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
