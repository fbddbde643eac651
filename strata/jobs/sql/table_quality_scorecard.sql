WITH t AS (
  SELECT 'crm_cust_info' AS table_name, count(*) AS total_records, count(*) FILTER (WHERE cst_id IS NULL) AS null_key_rows,
         count(DISTINCT cst_id) AS distinct_keys, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info)) AS distinct_rows
  FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', count(*), count(*) FILTER (WHERE prd_id IS NULL), count(DISTINCT prd_id),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info)) FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', count(*), count(*) FILTER (WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL),
         count(DISTINCT (upper(rtrim(sls_ord_num, ' ')), upper(rtrim(sls_prd_key, ' ')))) FILTER (WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details)) FROM crm_sales_details
  UNION ALL SELECT 'erp_cust_demographics', count(*), count(*) FILTER (WHERE cid IS NULL), count(DISTINCT upper(rtrim(cid, ' '))),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_demographics)) FROM erp_cust_demographics
  UNION ALL SELECT 'erp_cust_location', count(*), count(*) FILTER (WHERE cid IS NULL), count(DISTINCT upper(rtrim(cid, ' '))),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_location)) FROM erp_cust_location
  UNION ALL SELECT 'erp_product_categories', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT upper(rtrim(id, ' '))),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_product_categories)) FROM erp_product_categories)
SELECT table_name, total_records, null_key_rows, distinct_keys, total_records - null_key_rows - distinct_keys AS duplicate_rows,
       total_records - distinct_rows AS exact_repeat_rows,
       CAST(round(CAST(distinct_keys AS DECIMAL(38,6)) * 100 / nullif(total_records, 0), 2) AS DOUBLE) AS key_quality_pct
FROM t
