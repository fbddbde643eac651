SELECT s.sls_ord_num, p.prd_id, c.cst_id, s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date,
       s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_customers c ON c.cst_id = s.sls_cust_id
LEFT JOIN dim_products p ON p.prd_key_clean = s.sls_prd_key
