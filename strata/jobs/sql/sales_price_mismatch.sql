SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       count(*) FILTER (WHERE sls_sales <> sls_quantity * sls_price) AS mismatched_lines,
       CAST(coalesce(sum(abs(sls_sales - sls_quantity * sls_price)) FILTER (WHERE sls_sales <> sls_quantity * sls_price), 0) AS DECIMAL(22,2)) AS mismatch_amount
FROM silver_sales GROUP BY 1
