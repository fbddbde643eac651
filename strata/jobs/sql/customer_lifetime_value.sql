SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines, sum(sls_sales) AS revenue,
       CAST(sum(sls_quantity) AS BIGINT) AS units, min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
       CAST(sum(sls_sales) AS DOUBLE) / count(DISTINCT sls_ord_num) AS avg_order_value
FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
