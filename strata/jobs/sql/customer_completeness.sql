SELECT 'NULL_ANALYSIS' AS check_type,
  sum(CASE WHEN cst_id IS NULL THEN 1 ELSE 0 END) AS null_cst_id,
  sum(CASE WHEN cst_key IS NULL THEN 1 ELSE 0 END) AS null_cst_key,
  sum(CASE WHEN cst_firstname IS NULL OR trim(cst_firstname, ' ') = '' THEN 1 ELSE 0 END) AS null_empty_firstname,
  sum(CASE WHEN cst_lastname IS NULL OR trim(cst_lastname, ' ') = '' THEN 1 ELSE 0 END) AS null_empty_lastname,
  sum(CASE WHEN cst_marital_status IS NULL THEN 1 ELSE 0 END) AS null_marital_status,
  sum(CASE WHEN cst_gndr IS NULL THEN 1 ELSE 0 END) AS null_gender,
  sum(CASE WHEN cst_create_date IS NULL THEN 1 ELSE 0 END) AS null_create_date,
  count(*) AS total_records
FROM crm_cust_info
