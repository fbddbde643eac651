-- Monthly revenue on the first day of each month, with the feed rows extracted before it applied to Silver sales.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS known_at),
f AS (SELECT d.known_at, c.*, upper(trim(sls_ord_num, ' ')) AS ok, upper(trim(sls_prd_key, ' ')) AS pk,
             row_number() OVER (PARTITION BY d.known_at, upper(trim(sls_ord_num, ' ')), upper(trim(sls_prd_key, ' '))
                                ORDER BY extracted_at DESC, feed_seq DESC) AS rn
      FROM days d JOIN crm_sales_feed c ON c.extracted_at < d.known_at
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
lines AS (
  SELECT d.known_at, s.sls_order_dt, s.sls_sales FROM days d CROSS JOIN silver_sales s
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.known_at = d.known_at AND f.ok = upper(trim(s.sls_ord_num, ' '))
                    AND f.pk = upper(trim(s.sls_prd_key, ' ')))
  UNION ALL
  SELECT known_at, CASE WHEN regexp_matches(CAST(sls_order_dt AS VARCHAR), '^[0-9]{8}$') THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END,
         CASE WHEN sls_sales > 0 THEN sls_sales ELSE coalesce(sls_quantity * sls_price, 0) END
  FROM f WHERE rn = 1 AND upper(trim(change_type, ' ')) <> 'D'),
months AS (SELECT known_at, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, sum(sls_sales) AS revenue, count(*) AS lines
           FROM lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT m.known_at, m.order_month, CAST(m.revenue AS DECIMAL(20,2)) AS revenue, m.lines,
       CASE WHEN m.known_at > DATE '2024-02-01' AND m.order_month < m.known_at - INTERVAL 1 MONTH
            THEN CAST(m.revenue - coalesce(p.revenue, 0) AS DECIMAL(20,2)) END AS revision
FROM months m LEFT JOIN months p ON p.order_month = m.order_month AND p.known_at = m.known_at - INTERVAL 1 MONTH
WHERE m.order_month < m.known_at
