-- Current version per product code with its category (left join: products never dropped).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_key_clean ORDER BY prd_start_dt DESC NULLS LAST,
           prd_id ASC NULLS LAST, prd_key ASC NULLS LAST, cat_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
           prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_line_desc ASC NULLS LAST,
           prd_end_dt ASC NULLS LAST) AS rn
    FROM silver_products) x WHERE rn = 1),
cats AS (
  SELECT * FROM (
    SELECT upper(trim(id, ' ')) AS k, cat, subcat, maintenance,
           row_number() OVER (PARTITION BY upper(trim(id, ' ')) ORDER BY cat ASC NULLS LAST, subcat ASC NULLS LAST,
                              maintenance ASC NULLS LAST) AS rn
    FROM silver_categories) y WHERE rn = 1)
SELECT cur.prd_key_clean, cur.prd_id, cur.prd_nm, cur.cat_id, cats.cat, cats.subcat, cats.maintenance,
       cur.prd_cost, cur.prd_line_desc, cur.prd_start_dt
FROM cur LEFT JOIN cats ON cats.k = upper(trim(cur.cat_id, ' '))
