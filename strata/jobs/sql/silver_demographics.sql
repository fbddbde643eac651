-- Latest birth date per raw id, id rule, future dates removed, gender standardised.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY upper(rtrim(cid, ' ')) ORDER BY bdate DESC NULLS LAST,
         cid ASC NULLS LAST, gen ASC NULLS LAST) AS rn
  FROM erp_cust_demographics WHERE cid IS NOT NULL)
SELECT CASE WHEN upper(rtrim(cid, ' ')) LIKE '%NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(rtrim(replace(replace(trim(gen, ' '), chr(13), ''), chr(10), ''), ' ')) IN ('MALE', 'M') THEN 'Male'
            WHEN upper(rtrim(replace(replace(trim(gen, ' '), chr(13), ''), chr(10), ''), ' ')) IN ('FEMALE', 'F') THEN 'Female'
            ELSE 'Unknown' END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_date_loaded
FROM d WHERE rn = 1
