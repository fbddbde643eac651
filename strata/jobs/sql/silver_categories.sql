-- One row per category id; text trimmed, maintenance flag standardised.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY upper(rtrim(id, ' ')) ORDER BY id ASC NULLS LAST, cat ASC NULLS LAST,
         subcat ASC NULLS LAST, maintenance ASC NULLS LAST) AS rn
  FROM erp_product_categories WHERE id IS NOT NULL)
SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat,
       CASE WHEN upper(trim(maintenance, ' ')) IN ('YES', 'Y', '1', 'TRUE') THEN 'Yes'
            WHEN upper(trim(maintenance, ' ')) IN ('NO', 'N', '0', 'FALSE') THEN 'No' ELSE 'Unknown' END AS maintenance,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_date_loaded
FROM d WHERE rn = 1
