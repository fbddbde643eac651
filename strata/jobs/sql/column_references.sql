-- Every ordered pair of columns compared by a join of their values.
WITH cells(tab, col, is_number, v) AS (
  SELECT 'crm_cust_info', 'cst_id', true, CAST(cst_id AS VARCHAR) FROM crm_cust_info
  UNION ALL
  SELECT 'crm_cust_info', 'cst_key', false, upper(trim(cst_key, ' ')) FROM crm_cust_info
  UNION ALL
  SELECT 'crm_cust_info', 'cst_firstname', false, upper(trim(cst_firstname, ' ')) FROM crm_cust_info
  UNION ALL
  SELECT 'crm_cust_info', 'cst_lastname', false, upper(trim(cst_lastname, ' ')) FROM crm_cust_info
  UNION ALL
  SELECT 'crm_cust_info', 'cst_marital_status', false, upper(trim(cst_marital_status, ' ')) FROM crm_cust_info
  UNION ALL
  SELECT 'crm_cust_info', 'cst_gndr', false, upper(trim(cst_gndr, ' ')) FROM crm_cust_info
  UNION ALL
  SELECT 'crm_prd_info', 'prd_id', true, CAST(prd_id AS VARCHAR) FROM crm_prd_info
  UNION ALL
  SELECT 'crm_prd_info', 'prd_key', false, upper(trim(prd_key, ' ')) FROM crm_prd_info
  UNION ALL
  SELECT 'crm_prd_info', 'prd_nm', false, upper(trim(prd_nm, ' ')) FROM crm_prd_info
  UNION ALL
  SELECT 'crm_prd_info', 'prd_line', false, upper(trim(prd_line, ' ')) FROM crm_prd_info
  UNION ALL
  SELECT 'crm_prd_info', 'cat_id', false, upper(trim(replace(substr(prd_key, 1, 5), '-', '_'), ' ')) FROM crm_prd_info
  UNION ALL
  SELECT 'crm_prd_info', 'prd_key_clean', false, upper(trim(substr(prd_key, 7), ' ')) FROM crm_prd_info
  UNION ALL
  SELECT 'crm_sales_details', 'sls_ord_num', false, upper(trim(sls_ord_num, ' ')) FROM crm_sales_details
  UNION ALL
  SELECT 'crm_sales_details', 'sls_prd_key', false, upper(trim(sls_prd_key, ' ')) FROM crm_sales_details
  UNION ALL
  SELECT 'crm_sales_details', 'sls_cust_id', true, CAST(sls_cust_id AS VARCHAR) FROM crm_sales_details
  UNION ALL
  SELECT 'erp_cust_demographics', 'cid', false, upper(trim(regexp_replace(upper(trim(cid, ' ')), '^NAS', ''), ' ')) FROM erp_cust_demographics
  UNION ALL
  SELECT 'erp_cust_demographics', 'gen', false, upper(trim(gen, ' ')) FROM erp_cust_demographics
  UNION ALL
  SELECT 'erp_cust_location', 'cid', false, upper(trim(cid, ' ')) FROM erp_cust_location
  UNION ALL
  SELECT 'erp_cust_location', 'cntry', false, upper(trim(cntry, ' ')) FROM erp_cust_location
  UNION ALL
  SELECT 'erp_product_categories', 'id', false, upper(trim(id, ' ')) FROM erp_product_categories
  UNION ALL
  SELECT 'erp_product_categories', 'cat', false, upper(trim(cat, ' ')) FROM erp_product_categories
  UNION ALL
  SELECT 'erp_product_categories', 'subcat', false, upper(trim(subcat, ' ')) FROM erp_product_categories
  UNION ALL
  SELECT 'erp_product_categories', 'maintenance', false, upper(trim(maintenance, ' ')) FROM erp_product_categories),
held AS (SELECT tab, col, is_number, v, count(*) AS n FROM cells WHERE v <> '' GROUP BY ALL),
sizes AS (SELECT tab, col, sum(n) AS n, count(*) AS vals FROM held GROUP BY ALL),
shared AS (SELECT c.tab AS ct, c.col AS cc, p.tab AS pt, p.col AS pc, sum(c.n) AS matched
           FROM held c JOIN held p ON c.v = p.v AND c.is_number = p.is_number AND (c.tab <> p.tab OR c.col <> p.col) GROUP BY ALL)
SELECT ct AS child_table, cc AS child_column, pt AS parent_table, pc AS parent_column, CAST(c.n AS BIGINT) AS child_rows,
       CAST(matched AS BIGINT) AS matched_rows, CAST(matched AS DOUBLE) / c.n AS coverage, p.vals AS parent_values
FROM shared JOIN sizes c ON c.tab = ct AND c.col = cc JOIN sizes p ON p.tab = pt AND p.col = pc
WHERE matched / c.n >= 0.9
