WITH crm AS (SELECT cst_id, cst_gndr AS crm_gender, upper(trim(cst_key, ' ')) AS k
             FROM silver_customers WHERE cst_gndr IN ('Male', 'Female')),
erp AS (SELECT CASE WHEN upper(trim(cid, ' ')) LIKE 'NAS%' THEN substr(upper(trim(cid, ' ')), 4) ELSE upper(trim(cid, ' ')) END AS k,
               CASE WHEN upper(rtrim(replace(replace(trim(gen, ' '), chr(13), ''), chr(10), ''), ' ')) IN ('MALE', 'M') THEN 'Male'
                    WHEN upper(rtrim(replace(replace(trim(gen, ' '), chr(13), ''), chr(10), ''), ' ')) IN ('FEMALE', 'F') THEN 'Female'
                    ELSE 'Unknown' END AS g
        FROM erp_cust_demographics WHERE cid IS NOT NULL)
SELECT cst_id, crm_gender,
       count(*) FILTER (WHERE g <> crm_gender AND g IN ('Male', 'Female')) AS conflicting_rows,
       count(*) FILTER (WHERE g = crm_gender) AS agreeing_rows
FROM crm JOIN erp USING (k) GROUP BY 1, 2
HAVING count(*) FILTER (WHERE g <> crm_gender AND g IN ('Male', 'Female')) > 0
