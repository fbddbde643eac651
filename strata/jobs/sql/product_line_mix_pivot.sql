SELECT cat AS category,
       coalesce(sum(sales_amount) FILTER (WHERE prd_line_desc = 'Mountain'), 0) AS mountain,
       coalesce(sum(sales_amount) FILTER (WHERE prd_line_desc = 'Road'), 0) AS road,
       coalesce(sum(sales_amount) FILTER (WHERE prd_line_desc = 'Touring'), 0) AS touring,
       coalesce(sum(sales_amount) FILTER (WHERE prd_line_desc = 'Other'), 0) AS other,
       coalesce(sum(sales_amount) FILTER (WHERE prd_line_desc IN ('Mountain', 'Road', 'Touring', 'Other')), 0) AS total
FROM sales_flat WHERE prd_id IS NOT NULL GROUP BY cat
