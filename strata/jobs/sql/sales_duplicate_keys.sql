WITH r AS (SELECT *, count(*) AS n FROM crm_sales_details GROUP BY ALL)
SELECT upper(rtrim(sls_ord_num, ' ')) AS ord_key, upper(rtrim(sls_prd_key, ' ')) AS prd_key,
       CAST(sum(n) AS BIGINT) AS line_count, CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM r GROUP BY 1, 2 HAVING sum(n) > 1
