SELECT 'STRING_QUALITY_ISSUES' AS check_type,
  sum(CASE WHEN cst_firstname IS NOT NULL AND rtrim(cst_firstname, ' ') <> trim(cst_firstname, ' ') THEN 1 ELSE 0 END) AS firstname_whitespace_issues,
  sum(CASE WHEN cst_lastname IS NOT NULL AND rtrim(cst_lastname, ' ') <> trim(cst_lastname, ' ') THEN 1 ELSE 0 END) AS lastname_whitespace_issues,
  sum(CASE WHEN cst_firstname IS NOT NULL AND trim(cst_firstname, ' ') = '' THEN 1 ELSE 0 END) AS empty_firstname,
  sum(CASE WHEN cst_lastname IS NOT NULL AND trim(cst_lastname, ' ') = '' THEN 1 ELSE 0 END) AS empty_lastname
FROM crm_cust_info
