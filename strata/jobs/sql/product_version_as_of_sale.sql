WITH v AS (SELECT prd_key_clean, prd_start_dt, prd_id, prd_cost FROM (
             SELECT *, row_number() OVER (PARTITION BY prd_key_clean, prd_start_dt ORDER BY prd_id ASC NULLS LAST) AS rn
             FROM silver_products WHERE prd_key_clean IS NOT NULL AND prd_start_dt IS NOT NULL) x WHERE rn = 1),
l AS (SELECT row_number() OVER () AS line_id, sls_ord_num, sls_prd_key, sls_order_dt AS order_date, sls_price
      FROM silver_sales WHERE sls_order_dt IS NOT NULL),
m AS (SELECT l.line_id, arg_max(v.prd_id, v.prd_start_dt) AS prd_id, arg_max(v.prd_cost, v.prd_start_dt) AS version_cost
      FROM l JOIN v ON v.prd_key_clean = l.sls_prd_key AND v.prd_start_dt <= l.order_date GROUP BY l.line_id)
SELECT l.sls_ord_num, l.sls_prd_key, l.order_date, m.prd_id, m.version_cost, l.sls_price,
       l.sls_price - m.version_cost AS margin
FROM l LEFT JOIN m USING (line_id)
