SELECT 'MARITAL_STATUS_VALUES' AS check_type, min(cst_marital_status) AS cst_marital_status, count(*) AS record_count
FROM crm_cust_info WHERE cst_marital_status IS NOT NULL GROUP BY upper(rtrim(cst_marital_status, ' '))
