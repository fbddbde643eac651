SELECT prd_key, count(*) AS versions,
       count(*) FILTER (WHERE prd_start_dt IS NOT NULL AND prd_end_dt IS NOT NULL AND prd_end_dt < prd_start_dt) AS inverted_versions,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions,
       count(*) FILTER (WHERE prd_start_dt IS NULL) AS missing_start
FROM silver_products GROUP BY prd_key
HAVING count(*) FILTER (WHERE prd_start_dt IS NOT NULL AND prd_end_dt IS NOT NULL AND prd_end_dt < prd_start_dt)
       + count(*) FILTER (WHERE prd_start_dt IS NULL) > 0 OR count(*) FILTER (WHERE prd_end_dt IS NULL) > 1
