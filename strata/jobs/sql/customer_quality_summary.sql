WITH a AS (
  SELECT count(*) AS total_records, count(DISTINCT cst_id) AS unique_customers,
         sum(CASE WHEN cst_id IS NULL THEN 1 ELSE 0 END) AS null_primary_keys,
         sum(CASE WHEN cst_firstname IS NULL OR trim(cst_firstname, ' ') = '' THEN 1 ELSE 0 END) AS incomplete_names
  FROM crm_cust_info)
SELECT 'QUALITY_SUMMARY' AS check_type, total_records, unique_customers,
       total_records - unique_customers AS duplicate_records, null_primary_keys, incomplete_names,
       CAST(round(CAST(unique_customers AS DECIMAL(38,6)) * 100 / nullif(total_records, 0), 2) AS DOUBLE) AS data_uniqueness_pct,
       CAST(round(CAST(total_records - null_primary_keys - (total_records - unique_customers) - incomplete_names AS DECIMAL(38,6)) * 100
                  / nullif(total_records, 0), 2) AS DOUBLE) AS data_quality_score_pct
FROM a
