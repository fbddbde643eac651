SELECT country, gender, marital_status, count(*) AS customers, count(birth_date) AS with_birth_date
FROM dim_customers GROUP BY ALL
