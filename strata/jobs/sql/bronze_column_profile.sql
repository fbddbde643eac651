-- Per column of the six Bronze tables: rows, NULLs, blanks and padding (text only), exact distinct values.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS total_rows, count(*) - count(cst_id) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT cst_id) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS total_rows, count(*) - count(cst_key) AS null_count, count(*) FILTER (WHERE cst_key IS NOT NULL AND trim(cst_key, ' ') = '') AS blank_count, count(*) FILTER (WHERE cst_key IS NOT NULL AND (cst_key LIKE ' %' OR cst_key LIKE '% ')) AS padded_count, count(DISTINCT cst_key) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS total_rows, count(*) - count(cst_firstname) AS null_count, count(*) FILTER (WHERE cst_firstname IS NOT NULL AND trim(cst_firstname, ' ') = '') AS blank_count, count(*) FILTER (WHERE cst_firstname IS NOT NULL AND (cst_firstname LIKE ' %' OR cst_firstname LIKE '% ')) AS padded_count, count(DISTINCT cst_firstname) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS total_rows, count(*) - count(cst_lastname) AS null_count, count(*) FILTER (WHERE cst_lastname IS NOT NULL AND trim(cst_lastname, ' ') = '') AS blank_count, count(*) FILTER (WHERE cst_lastname IS NOT NULL AND (cst_lastname LIKE ' %' OR cst_lastname LIKE '% ')) AS padded_count, count(DISTINCT cst_lastname) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS total_rows, count(*) - count(cst_marital_status) AS null_count, count(*) FILTER (WHERE cst_marital_status IS NOT NULL AND trim(cst_marital_status, ' ') = '') AS blank_count, count(*) FILTER (WHERE cst_marital_status IS NOT NULL AND (cst_marital_status LIKE ' %' OR cst_marital_status LIKE '% ')) AS padded_count, count(DISTINCT cst_marital_status) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS total_rows, count(*) - count(cst_gndr) AS null_count, count(*) FILTER (WHERE cst_gndr IS NOT NULL AND trim(cst_gndr, ' ') = '') AS blank_count, count(*) FILTER (WHERE cst_gndr IS NOT NULL AND (cst_gndr LIKE ' %' OR cst_gndr LIKE '% ')) AS padded_count, count(DISTINCT cst_gndr) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS total_rows, count(*) - count(cst_create_date) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT cst_create_date) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS total_rows, count(*) - count(prd_id) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT prd_id) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS total_rows, count(*) - count(prd_key) AS null_count, count(*) FILTER (WHERE prd_key IS NOT NULL AND trim(prd_key, ' ') = '') AS blank_count, count(*) FILTER (WHERE prd_key IS NOT NULL AND (prd_key LIKE ' %' OR prd_key LIKE '% ')) AS padded_count, count(DISTINCT prd_key) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS total_rows, count(*) - count(prd_nm) AS null_count, count(*) FILTER (WHERE prd_nm IS NOT NULL AND trim(prd_nm, ' ') = '') AS blank_count, count(*) FILTER (WHERE prd_nm IS NOT NULL AND (prd_nm LIKE ' %' OR prd_nm LIKE '% ')) AS padded_count, count(DISTINCT prd_nm) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS total_rows, count(*) - count(prd_cost) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT prd_cost) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS total_rows, count(*) - count(prd_line) AS null_count, count(*) FILTER (WHERE prd_line IS NOT NULL AND trim(prd_line, ' ') = '') AS blank_count, count(*) FILTER (WHERE prd_line IS NOT NULL AND (prd_line LIKE ' %' OR prd_line LIKE '% ')) AS padded_count, count(DISTINCT prd_line) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS total_rows, count(*) - count(prd_start_dt) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT prd_start_dt) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS total_rows, count(*) - count(prd_end_dt) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT prd_end_dt) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS total_rows, count(*) - count(sls_ord_num) AS null_count, count(*) FILTER (WHERE sls_ord_num IS NOT NULL AND trim(sls_ord_num, ' ') = '') AS blank_count, count(*) FILTER (WHERE sls_ord_num IS NOT NULL AND (sls_ord_num LIKE ' %' OR sls_ord_num LIKE '% ')) AS padded_count, count(DISTINCT sls_ord_num) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS total_rows, count(*) - count(sls_prd_key) AS null_count, count(*) FILTER (WHERE sls_prd_key IS NOT NULL AND trim(sls_prd_key, ' ') = '') AS blank_count, count(*) FILTER (WHERE sls_prd_key IS NOT NULL AND (sls_prd_key LIKE ' %' OR sls_prd_key LIKE '% ')) AS padded_count, count(DISTINCT sls_prd_key) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS total_rows, count(*) - count(sls_cust_id) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sls_cust_id) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS total_rows, count(*) - count(sls_order_dt) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sls_order_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS total_rows, count(*) - count(sls_ship_dt) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sls_ship_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS total_rows, count(*) - count(sls_due_dt) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sls_due_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS total_rows, count(*) - count(sls_sales) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sls_sales) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS total_rows, count(*) - count(sls_quantity) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sls_quantity) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS total_rows, count(*) - count(sls_price) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sls_price) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_demographics' AS table_name, 'cid' AS column_name, count(*) AS total_rows, count(*) - count(cid) AS null_count, count(*) FILTER (WHERE cid IS NOT NULL AND trim(cid, ' ') = '') AS blank_count, count(*) FILTER (WHERE cid IS NOT NULL AND (cid LIKE ' %' OR cid LIKE '% ')) AS padded_count, count(DISTINCT cid) AS distinct_count FROM erp_cust_demographics
UNION ALL
SELECT 'erp_cust_demographics' AS table_name, 'bdate' AS column_name, count(*) AS total_rows, count(*) - count(bdate) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT bdate) AS distinct_count FROM erp_cust_demographics
UNION ALL
SELECT 'erp_cust_demographics' AS table_name, 'gen' AS column_name, count(*) AS total_rows, count(*) - count(gen) AS null_count, count(*) FILTER (WHERE gen IS NOT NULL AND trim(gen, ' ') = '') AS blank_count, count(*) FILTER (WHERE gen IS NOT NULL AND (gen LIKE ' %' OR gen LIKE '% ')) AS padded_count, count(DISTINCT gen) AS distinct_count FROM erp_cust_demographics
UNION ALL
SELECT 'erp_cust_location' AS table_name, 'cid' AS column_name, count(*) AS total_rows, count(*) - count(cid) AS null_count, count(*) FILTER (WHERE cid IS NOT NULL AND trim(cid, ' ') = '') AS blank_count, count(*) FILTER (WHERE cid IS NOT NULL AND (cid LIKE ' %' OR cid LIKE '% ')) AS padded_count, count(DISTINCT cid) AS distinct_count FROM erp_cust_location
UNION ALL
SELECT 'erp_cust_location' AS table_name, 'cntry' AS column_name, count(*) AS total_rows, count(*) - count(cntry) AS null_count, count(*) FILTER (WHERE cntry IS NOT NULL AND trim(cntry, ' ') = '') AS blank_count, count(*) FILTER (WHERE cntry IS NOT NULL AND (cntry LIKE ' %' OR cntry LIKE '% ')) AS padded_count, count(DISTINCT cntry) AS distinct_count FROM erp_cust_location
UNION ALL
SELECT 'erp_product_categories' AS table_name, 'id' AS column_name, count(*) AS total_rows, count(*) - count(id) AS null_count, count(*) FILTER (WHERE id IS NOT NULL AND trim(id, ' ') = '') AS blank_count, count(*) FILTER (WHERE id IS NOT NULL AND (id LIKE ' %' OR id LIKE '% ')) AS padded_count, count(DISTINCT id) AS distinct_count FROM erp_product_categories
UNION ALL
SELECT 'erp_product_categories' AS table_name, 'cat' AS column_name, count(*) AS total_rows, count(*) - count(cat) AS null_count, count(*) FILTER (WHERE cat IS NOT NULL AND trim(cat, ' ') = '') AS blank_count, count(*) FILTER (WHERE cat IS NOT NULL AND (cat LIKE ' %' OR cat LIKE '% ')) AS padded_count, count(DISTINCT cat) AS distinct_count FROM erp_product_categories
UNION ALL
SELECT 'erp_product_categories' AS table_name, 'subcat' AS column_name, count(*) AS total_rows, count(*) - count(subcat) AS null_count, count(*) FILTER (WHERE subcat IS NOT NULL AND trim(subcat, ' ') = '') AS blank_count, count(*) FILTER (WHERE subcat IS NOT NULL AND (subcat LIKE ' %' OR subcat LIKE '% ')) AS padded_count, count(DISTINCT subcat) AS distinct_count FROM erp_product_categories
UNION ALL
SELECT 'erp_product_categories' AS table_name, 'maintenance' AS column_name, count(*) AS total_rows, count(*) - count(maintenance) AS null_count, count(*) FILTER (WHERE maintenance IS NOT NULL AND trim(maintenance, ' ') = '') AS blank_count, count(*) FILTER (WHERE maintenance IS NOT NULL AND (maintenance LIKE ' %' OR maintenance LIKE '% ')) AS padded_count, count(DISTINCT maintenance) AS distinct_count FROM erp_product_categories
