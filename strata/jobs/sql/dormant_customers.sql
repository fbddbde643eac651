WITH p AS (SELECT sls_cust_id, max(sls_order_dt) AS last_order, sum(sls_sales) AS lifetime_revenue
           FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1)
SELECT p.sls_cust_id, p.last_order, CAST(DATE '2025-01-01' - p.last_order AS INTEGER) AS days_since,
       p.lifetime_revenue, c.cst_key
FROM p LEFT JOIN silver_customers c ON c.cst_id = p.sls_cust_id
WHERE p.last_order < DATE '2024-01-02'
