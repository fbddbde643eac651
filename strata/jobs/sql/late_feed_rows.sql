WITH w AS (SELECT *, max(extracted_at) OVER (ORDER BY feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM crm_sales_feed)
SELECT feed_seq, extract_file, extracted_at, CAST(epoch(prev_max) - epoch(extracted_at) AS BIGINT) AS lateness_seconds,
       CAST(CAST(extracted_at AS DATE) - CASE WHEN regexp_matches(CAST(sls_order_dt AS VARCHAR), '^[0-9]{8}$')
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS INTEGER) AS order_lag_days
FROM w WHERE prev_max > extracted_at
