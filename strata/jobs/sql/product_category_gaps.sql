WITH k AS (SELECT DISTINCT upper(trim(id, ' ')) AS k FROM silver_categories),
m AS (SELECT * FROM silver_products p WHERE cat_id IS NOT NULL AND upper(trim(cat_id, ' ')) NOT IN (SELECT k FROM k WHERE k IS NOT NULL)),
keys AS (SELECT DISTINCT cat_id, prd_key_clean FROM m)
SELECT m.cat_id, count(*) AS product_versions, count(DISTINCT m.prd_key_clean) AS products,
       coalesce((SELECT count(*) FROM silver_sales s JOIN keys ON keys.prd_key_clean = s.sls_prd_key WHERE keys.cat_id = m.cat_id), 0) AS sales_lines
FROM m GROUP BY m.cat_id
