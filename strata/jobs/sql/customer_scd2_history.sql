WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key ASC NULLS LAST,
         cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST,
         cst_gndr ASC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
u AS (SELECT * FROM v WHERE rn = 1)
SELECT cst_id, cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS DATE) AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current,
       trim(cst_key, ' ') AS cst_key, trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS marital_status,
       CASE upper(rtrim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS gender
FROM u
