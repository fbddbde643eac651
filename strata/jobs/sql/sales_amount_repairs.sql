WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')), upper(rtrim(sls_prd_key, ' '))
         ORDER BY sls_order_dt DESC NULLS LAST, sls_ord_num ASC NULLS LAST, sls_prd_key ASC NULLS LAST,
                  sls_cust_id ASC NULLS LAST, sls_ship_dt ASC NULLS LAST, sls_due_dt ASC NULLS LAST,
                  sls_sales ASC NULLS LAST, sls_quantity ASC NULLS LAST, sls_price ASC NULLS LAST) AS rn
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL) x WHERE rn = 1),
r AS (SELECT *, CASE WHEN sls_sales > 0 THEN sls_sales ELSE coalesce(sls_quantity * sls_price, 0) END AS rs,
             CASE WHEN sls_price IS NULL OR sls_price = 0 THEN
                    CASE WHEN sls_quantity IS NOT NULL AND sls_quantity <> 0 AND sls_sales IS NOT NULL THEN sign(sls_sales) * sign(sls_quantity) ELSE 0 END
                  WHEN sls_price < 0 THEN 1 ELSE 1 END AS rp_sign
      FROM s)
SELECT count(*) AS surviving_lines,
  count(*) FILTER (WHERE (sls_sales IS NULL OR sls_sales <= 0) AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL) AS sales_derived,
  count(*) FILTER (WHERE (sls_sales IS NULL OR sls_sales <= 0) AND NOT (sls_quantity IS NOT NULL AND sls_price IS NOT NULL)) AS sales_zeroed,
  count(*) FILTER (WHERE sls_quantity IS NULL OR sls_quantity < 0) AS quantity_zeroed,
  count(*) FILTER (WHERE (sls_price IS NULL OR sls_price = 0) AND sls_quantity IS NOT NULL AND sls_quantity <> 0 AND sls_sales IS NOT NULL) AS price_derived,
  count(*) FILTER (WHERE (sls_price IS NULL OR sls_price = 0) AND NOT (sls_quantity IS NOT NULL AND sls_quantity <> 0 AND sls_sales IS NOT NULL)) AS price_zeroed,
  count(*) FILTER (WHERE sls_price < 0) AS price_negated,
  count(*) FILTER (WHERE rs < 0 OR (rp_sign < 0 AND round(abs(sls_sales) / abs(sls_quantity), 2) > 0)) AS negative_outputs
FROM r
