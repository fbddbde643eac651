SELECT count(*) AS total_lines, count(*) FILTER (WHERE sls_order_dt IS NULL) AS missing_order_date,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS ship_before_order,
       count(*) FILTER (WHERE sls_due_dt < sls_ship_dt) AS due_before_ship,
       count(*) FILTER (WHERE sls_due_dt < sls_order_dt) AS due_before_order
FROM silver_sales
