SELECT 'GENDER_VALUES' AS check_type, min(cst_gndr) AS cst_gndr, count(*) AS record_count
FROM crm_cust_info WHERE cst_gndr IS NOT NULL GROUP BY upper(rtrim(cst_gndr, ' '))
