WITH c AS (SELECT sls_cust_id, CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
                  count(DISTINCT sls_ord_num) AS frequency, sum(sls_sales) AS monetary
           FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM c),
w AS (SELECT c.*,
        (SELECT count(*) FROM c c2 WHERE c2.recency_days > c.recency_days) AS wr,
        (SELECT count(*) FROM c c2 WHERE c2.frequency < c.frequency) AS wf,
        (SELECT count(*) FROM c c2 WHERE c2.monetary < c.monetary) AS wm
      FROM c)
SELECT sls_cust_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * wr / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * wf / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * wm / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * wr / n) AS INTEGER) || CAST(1 + floor(5 * wf / n) AS INTEGER) || CAST(1 + floor(5 * wm / n) AS INTEGER) AS rfm_code
FROM w, n
