WITH k AS (SELECT *, upper(trim(sls_ord_num, ' ')) AS ord_key, upper(trim(sls_prd_key, ' ')) AS prd_key,
                  upper(trim(change_type, ' ')) AS code
           FROM crm_sales_feed WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT ord_key, prd_key, count(*) FILTER (WHERE code = 'I') AS inserts, count(*) FILTER (WHERE code = 'U') AS updates,
       count(*) FILTER (WHERE code = 'D') AS deletes, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at,
       CASE WHEN arg_max(code, (extracted_at, feed_seq)) = 'D' THEN 'deleted' ELSE 'present' END AS final_state
FROM k GROUP BY ord_key, prd_key
