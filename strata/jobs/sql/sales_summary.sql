SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, cat AS category, country,
       sum(sales_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT sls_ord_num) AS orders, count(DISTINCT cst_id) AS customers
FROM sales_flat GROUP BY ALL
