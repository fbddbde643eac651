-- Rows of each published Gold object.
SELECT 'dim_customers' AS object_name, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'sales_flat', (SELECT count(*) FROM sales_flat)
UNION ALL SELECT 'sales_summary', (SELECT count(*) FROM (SELECT DISTINCT date_trunc('month', order_date), cat, country FROM sales_flat))
