WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, 50 AS max_length, length(rtrim(cst_key, ' ')) AS len FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_firstname', 50, length(rtrim(cst_firstname, ' ')) FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', 50, length(rtrim(cst_lastname, ' ')) FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', 50, length(rtrim(cst_marital_status, ' ')) FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', 50, length(rtrim(cst_gndr, ' ')) FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_key', 50, length(rtrim(prd_key, ' ')) FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', 255, length(rtrim(prd_nm, ' ')) FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', 50, length(rtrim(prd_line, ' ')) FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', 50, length(rtrim(sls_ord_num, ' ')) FROM crm_sales_details
  UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', 50, length(rtrim(sls_prd_key, ' ')) FROM crm_sales_details
  UNION ALL SELECT 'erp_cust_demographics', 'cid', 50, length(rtrim(cid, ' ')) FROM erp_cust_demographics
  UNION ALL SELECT 'erp_cust_demographics', 'gen', 20, length(rtrim(gen, ' ')) FROM erp_cust_demographics
  UNION ALL SELECT 'erp_cust_location', 'cid', 50, length(rtrim(cid, ' ')) FROM erp_cust_location
  UNION ALL SELECT 'erp_cust_location', 'cntry', 100, length(rtrim(cntry, ' ')) FROM erp_cust_location
  UNION ALL SELECT 'erp_product_categories', 'id', 50, length(rtrim(id, ' ')) FROM erp_product_categories
  UNION ALL SELECT 'erp_product_categories', 'cat', 100, length(rtrim(cat, ' ')) FROM erp_product_categories
  UNION ALL SELECT 'erp_product_categories', 'subcat', 100, length(rtrim(subcat, ' ')) FROM erp_product_categories
  UNION ALL SELECT 'erp_product_categories', 'maintenance', 10, length(rtrim(maintenance, ' ')) FROM erp_product_categories)
SELECT table_name, column_name, max_length, count(*) FILTER (WHERE len > max_length) AS oversize_values,
       CAST(max(len) AS INTEGER) AS longest
FROM v GROUP BY ALL HAVING count(*) FILTER (WHERE len > max_length) > 0
