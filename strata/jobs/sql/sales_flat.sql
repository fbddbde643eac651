-- Every Silver line with its customer and product attributes (NULL where unmatched).
SELECT s.sls_ord_num, s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
       s.sls_price AS price, c.cst_id, c.first_name, c.last_name, c.gender, c.birth_date, c.country,
       p.prd_id, p.prd_nm, p.cat, p.subcat, p.prd_line_desc
FROM silver_sales s
LEFT JOIN dim_customers c ON c.cst_id = s.sls_cust_id
LEFT JOIN dim_products p ON p.prd_key_clean = s.sls_prd_key
