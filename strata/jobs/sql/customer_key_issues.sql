SELECT cst_id, count(*) AS record_count,
       CASE WHEN cst_id IS NULL THEN 'NULL_PRIMARY_KEY' ELSE 'DUPLICATE_PRIMARY_KEY' END AS issue_type
FROM crm_cust_info GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
