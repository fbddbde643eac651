SELECT upper(trim(replace(replace(cntry, chr(13), ''), chr(10), ''), ' ')) AS country_norm,
       count(DISTINCT cntry) AS raw_variants, count(*) AS row_count, count(DISTINCT upper(trim(cid, ' '))) AS customers
FROM erp_cust_location WHERE cntry IS NOT NULL GROUP BY 1
