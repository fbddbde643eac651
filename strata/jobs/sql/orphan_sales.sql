SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
       NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id) AS missing_customer,
       NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key_clean = s.sls_prd_key) AS missing_product
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
   OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key_clean = s.sls_prd_key)
