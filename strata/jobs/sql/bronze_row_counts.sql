-- Row count of each Bronze table, labelled.
SELECT 'CRM Customer Info' AS TableName, count(*) AS RecordCount FROM crm_cust_info
UNION ALL SELECT 'CRM Product Info', count(*) FROM crm_prd_info
UNION ALL SELECT 'CRM Sales Details', count(*) FROM crm_sales_details
UNION ALL SELECT 'ERP Customer Demographics', count(*) FROM erp_cust_demographics
UNION ALL SELECT 'ERP Customer Location', count(*) FROM erp_cust_location
UNION ALL SELECT 'ERP Product Categories', count(*) FROM erp_product_categories
