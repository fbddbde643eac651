SELECT cst_id, count(*) AS duplicate_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1
