-- One row per version id; key split, line decoded, end dates closed by the next start.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY prd_id ORDER BY prd_start_dt DESC NULLS LAST,
         prd_key ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST,
         prd_end_dt ASC NULLS LAST) AS rn
  FROM crm_prd_info WHERE prd_id IS NOT NULL),
s AS (SELECT * EXCLUDE (rn) FROM d WHERE rn = 1),
c AS (SELECT *, lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt ASC NULLS FIRST,
         prd_id ASC NULLS LAST, prd_key ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST,
         prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST) AS nxt FROM s)
SELECT prd_id, trim(prd_key, ' ') AS prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key_clean, trim(prd_nm, ' ') AS prd_nm,
       coalesce(prd_cost, 0) AS prd_cost, trim(prd_line, ' ') AS prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring' ELSE 'Other' END AS prd_line_desc,
       prd_start_dt, coalesce(CAST(nxt - 1 AS DATE), prd_end_dt) AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_date_loaded
FROM c
