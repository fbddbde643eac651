SELECT sls_ord_num, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units, sum(sls_sales) AS revenue,
       min(sls_order_dt) AS order_date, count(DISTINCT sls_cust_id) AS customers
FROM silver_sales GROUP BY sls_ord_num
