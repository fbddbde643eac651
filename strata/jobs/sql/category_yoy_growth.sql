WITH p AS (SELECT cat AS category, CAST(year(order_date) AS INTEGER) AS order_year, sum(sales_amount) AS revenue
           FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(round(CAST(a.revenue - b.revenue AS DECIMAL(38,6)) * 100 / b.revenue, 2) AS DOUBLE) END AS growth_pct
FROM p a LEFT JOIN p b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
