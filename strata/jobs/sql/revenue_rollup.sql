SELECT CAST(grouping(cat) + grouping(subcat) + grouping(country) AS INTEGER) AS rollup_level,
       cat AS category, subcat AS subcategory, country, sum(sales_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sales_flat GROUP BY ROLLUP (cat, subcat, country)
