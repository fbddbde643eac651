SELECT 'crm_cust_info' AS table_name, count(*) AS bronze_rows, count(*) FILTER (WHERE cst_id IS NULL) AS null_key_dropped,
       count(*) - count(*) FILTER (WHERE cst_id IS NULL) - count(DISTINCT cst_id) AS dedup_dropped, count(DISTINCT cst_id) AS silver_rows
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info', count(*), count(*) FILTER (WHERE prd_id IS NULL),
       count(*) - count(*) FILTER (WHERE prd_id IS NULL) - count(DISTINCT prd_id), count(DISTINCT prd_id) FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details', count(*), count(*) FILTER (WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL),
       count(*) - count(*) FILTER (WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL)
         - count(DISTINCT (upper(rtrim(sls_ord_num, ' ')), upper(rtrim(sls_prd_key, ' ')))) FILTER (WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
       count(DISTINCT (upper(rtrim(sls_ord_num, ' ')), upper(rtrim(sls_prd_key, ' ')))) FILTER (WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_demographics', count(*), count(*) FILTER (WHERE cid IS NULL),
       count(*) - count(*) FILTER (WHERE cid IS NULL) - count(DISTINCT upper(rtrim(cid, ' '))), count(DISTINCT upper(rtrim(cid, ' ')))
FROM erp_cust_demographics
UNION ALL
SELECT 'erp_cust_location', count(*), count(*) FILTER (WHERE cid IS NULL OR cntry IS NULL),
       count(*) - count(*) FILTER (WHERE cid IS NULL OR cntry IS NULL)
         - count(DISTINCT upper(rtrim(cid, ' '))) FILTER (WHERE cntry IS NOT NULL),
       count(DISTINCT upper(rtrim(cid, ' '))) FILTER (WHERE cntry IS NOT NULL)
FROM erp_cust_location
UNION ALL
SELECT 'erp_product_categories', count(*), count(*) FILTER (WHERE id IS NULL),
       count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT upper(rtrim(id, ' '))), count(DISTINCT upper(rtrim(id, ' ')))
FROM erp_product_categories
