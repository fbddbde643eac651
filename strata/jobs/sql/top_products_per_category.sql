WITH p AS (SELECT cat AS category, prd_id, max(prd_nm) AS prd_nm, sum(sales_amount) AS revenue
           FROM sales_flat WHERE prd_id IS NOT NULL GROUP BY cat, prd_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM p)
SELECT category, prd_id, prd_nm, revenue, revenue_rank FROM r WHERE revenue_rank <= 10
