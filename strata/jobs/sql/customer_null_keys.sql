SELECT cst_id, count(*) AS null_key_count FROM crm_cust_info WHERE cst_id IS NULL GROUP BY cst_id
