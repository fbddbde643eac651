-- Open lines counted on every day on which a line of the product opens, and on the last day.
WITH l AS (SELECT sls_prd_key, sls_order_dt AS o, coalesce(sls_ship_dt, DATE '9999-12-31') AS s FROM silver_sales
           WHERE sls_order_dt <= DATE '2025-01-01' AND (sls_ship_dt IS NULL OR sls_ship_dt > sls_order_dt)),
days AS (SELECT DISTINCT sls_prd_key, o AS d FROM l UNION SELECT DISTINCT sls_prd_key, DATE '2025-01-01' FROM l),
n AS (SELECT d.sls_prd_key, d.d, count(l.o) AS n FROM days d LEFT JOIN l ON l.sls_prd_key = d.sls_prd_key AND l.o <= d.d AND d.d < l.s GROUP BY ALL)
SELECT sls_prd_key, max(n) AS peak_lines, arg_min(d, (-n, d)) AS peak_date, CAST(sum(n) FILTER (WHERE d = DATE '2025-01-01') AS BIGINT) AS open_lines
FROM n GROUP BY 1
