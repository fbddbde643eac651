-- Summary of the order lines that the feed leaves, per month and product category.
SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS order_month, p.cat AS category,
       CAST(sum(s.sls_sales) AS DECIMAL(20,2)) AS revenue, CAST(sum(s.sls_quantity) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT s.sls_ord_num) AS orders
FROM merge_feed_into_silver_sales s LEFT JOIN dim_products p ON p.prd_key_clean = s.sls_prd_key
GROUP BY 1, 2
