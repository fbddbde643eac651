SELECT country,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2019), 0) AS y2019,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2020), 0) AS y2020,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2021), 0) AS y2021,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2022), 0) AS y2022,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2023), 0) AS y2023,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2024), 0) AS y2024
FROM sales_flat WHERE year(order_date) BETWEEN 2019 AND 2024 GROUP BY country
