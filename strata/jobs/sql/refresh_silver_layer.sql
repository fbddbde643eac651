-- Rows of each rebuilt Silver table: one per distinct dedup key among rows whose required columns are set.
SELECT 'CRM Customer Info' AS table_name, count(DISTINCT cst_id) AS silver_count FROM crm_cust_info
UNION ALL SELECT 'CRM Product Info', count(DISTINCT prd_id) FROM crm_prd_info
UNION ALL SELECT 'CRM Sales Details', count(DISTINCT (upper(rtrim(sls_ord_num, ' ')), upper(rtrim(sls_prd_key, ' '))))
          FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
UNION ALL SELECT 'ERP Customer Demographics', count(DISTINCT upper(rtrim(cid, ' '))) FROM erp_cust_demographics
UNION ALL SELECT 'ERP Customer Location', count(DISTINCT upper(rtrim(cid, ' '))) FROM erp_cust_location WHERE cntry IS NOT NULL
UNION ALL SELECT 'ERP Product Categories', count(DISTINCT upper(rtrim(id, ' '))) FROM erp_product_categories
