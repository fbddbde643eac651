WITH p AS (SELECT country, cat AS category, sum(sales_amount) AS revenue FROM sales_flat GROUP BY country, cat)
SELECT country, category, revenue, sum(revenue) OVER (PARTITION BY country) AS country_revenue,
       CAST(revenue AS DOUBLE) * 100 / nullif(CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE), 0) AS share_pct
FROM p
