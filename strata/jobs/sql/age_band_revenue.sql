WITH a AS (
  SELECT *, year(order_date) - year(birth_date)
            - CASE WHEN month(order_date) < month(birth_date)
                     OR (month(order_date) = month(birth_date) AND day(order_date) < day(birth_date)) THEN 1 ELSE 0 END AS age
  FROM sales_flat)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'Unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS lines, sum(sales_amount) AS revenue, count(DISTINCT cst_id) AS customers
FROM a GROUP BY 1
