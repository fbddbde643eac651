-- Silver customers with ERP birth date, gender fallback and country (ERP ids normalised).
WITH demo AS (
  SELECT k, gen, bdate FROM (
    SELECT k, gen, bdate, row_number() OVER (PARTITION BY k ORDER BY gen ASC NULLS LAST, bdate ASC NULLS LAST) AS rn
    FROM (SELECT CASE WHEN upper(trim(cid, ' ')) LIKE 'NAS%' THEN substr(upper(trim(cid, ' ')), 4)
                      ELSE upper(trim(cid, ' ')) END AS k, gen, bdate
          FROM erp_cust_demographics WHERE cid IS NOT NULL) x) y WHERE rn = 1),
loc AS (
  SELECT k, cntry FROM (
    SELECT upper(trim(cid, ' ')) AS k, cntry,
           row_number() OVER (PARTITION BY upper(trim(cid, ' ')) ORDER BY cntry ASC NULLS LAST) AS rn
    FROM erp_cust_location WHERE cid IS NOT NULL) y WHERE rn = 1)
SELECT c.cst_id, c.cst_key, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'Unknown' THEN c.cst_gndr
            WHEN upper(rtrim(replace(replace(trim(d.gen, ' '), chr(13), ''), chr(10), ''), ' ')) IN ('MALE', 'M') THEN 'Male'
            WHEN upper(rtrim(replace(replace(trim(d.gen, ' '), chr(13), ''), chr(10), ''), ' ')) IN ('FEMALE', 'F') THEN 'Female'
            ELSE 'Unknown' END AS gender,
       CASE WHEN d.bdate <= DATE '2025-01-01' THEN d.bdate END AS birth_date,
       trim(l.cntry, ' ') AS country
FROM silver_customers c
LEFT JOIN demo d ON d.k = upper(trim(c.cst_key, ' '))
LEFT JOIN loc l ON l.k = upper(trim(c.cst_key, ' '))
