-- One row per customer key with a country; key and country trimmed.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY upper(rtrim(cid, ' ')) ORDER BY cid ASC NULLS LAST, cntry ASC NULLS LAST) AS rn
  FROM erp_cust_location WHERE cid IS NOT NULL AND cntry IS NOT NULL)
SELECT trim(cid, ' ') AS cid, trim(cntry, ' ') AS cntry, TIMESTAMP '2025-01-01 00:00:00' AS dwh_date_loaded
FROM d WHERE rn = 1
