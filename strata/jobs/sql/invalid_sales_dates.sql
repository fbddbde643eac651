WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS x FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details),
p AS (SELECT column_name, x,
        CASE WHEN regexp_matches(CAST(x AS VARCHAR), '^[0-9]{8}$') THEN CAST(try_strptime(CAST(x AS VARCHAR), '%Y%m%d') AS DATE) END AS d
      FROM v)
SELECT column_name, count(*) FILTER (WHERE x IS NULL) AS null_values,
       count(*) FILTER (WHERE x IS NOT NULL AND d IS NULL) AS invalid_values,
       count(d) AS valid_values, min(d) AS min_valid, max(d) AS max_valid
FROM p GROUP BY column_name
