WITH m AS (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, sum(sls_sales) AS revenue
           FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH)) AS DATE) AS order_month FROM m),
f AS (SELECT cal.order_month, coalesce(m.revenue, 0) AS revenue FROM cal LEFT JOIN m USING (order_month))
SELECT order_month, revenue, sum(revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       avg(revenue) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m
FROM f
