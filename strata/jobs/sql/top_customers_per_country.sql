WITH p AS (SELECT country, cst_id, sum(sales_amount) AS revenue, count(DISTINCT sls_ord_num) AS orders
           FROM sales_flat WHERE cst_id IS NOT NULL GROUP BY country, cst_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM p)
SELECT country, cst_id, revenue, orders, revenue_rank FROM r WHERE revenue_rank <= 5
