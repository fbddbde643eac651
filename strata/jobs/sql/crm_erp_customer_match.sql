WITH crm AS (SELECT upper(trim(cst_key, ' ')) AS k FROM silver_customers),
d AS (SELECT DISTINCT CASE WHEN upper(trim(cid, ' ')) LIKE 'NAS%' THEN substr(upper(trim(cid, ' ')), 4) ELSE upper(trim(cid, ' ')) END AS k
      FROM erp_cust_demographics WHERE cid IS NOT NULL),
l AS (SELECT DISTINCT upper(trim(cid, ' ')) AS k FROM erp_cust_location WHERE cid IS NOT NULL)
SELECT 'demographics' AS source, (SELECT count(*) FROM d) AS erp_keys,
       (SELECT count(*) FROM d WHERE k IN (SELECT k FROM crm WHERE k IS NOT NULL)) AS matched_keys,
       (SELECT count(*) FROM d WHERE k NOT IN (SELECT k FROM crm WHERE k IS NOT NULL)) AS unmatched_keys,
       (SELECT count(*) FROM crm WHERE k IS NULL OR k NOT IN (SELECT k FROM d)) AS customers_without_erp
UNION ALL
SELECT 'location', (SELECT count(*) FROM l),
       (SELECT count(*) FROM l WHERE k IN (SELECT k FROM crm WHERE k IS NOT NULL)),
       (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM crm WHERE k IS NOT NULL)),
       (SELECT count(*) FROM crm WHERE k IS NULL OR k NOT IN (SELECT k FROM l))
