WITH bad_customers AS (SELECT DISTINCT row_id FROM unlisted_values WHERE relation = 'stg_customers'),
assessed AS (
    SELECT source_name, row_id, copies,
           concat_ws(',',
               if(EXISTS (FROM unlisted_values v WHERE v.relation = logs.relation AND v.row_id = logs.row_id),
                  'accepted_values', NULL),
               if(company_id IS NULL, 'not_null', NULL),
               if(company_id IS NOT NULL
                  AND company_id NOT IN (SELECT company_id FROM customer_data EXCEPT FROM bad_customers),
                  'relationships', NULL),
               if(copies > 1, 'unique', NULL)) AS reasons
    FROM (
        SELECT 'subscription_events' AS source_name, 'stg_subscription_events' AS relation,
               subscription_event_id AS row_id, company_id, count(*) AS copies
        FROM subscription_events GROUP BY ALL
        UNION ALL SELECT 'usage_data', 'stg_usage_events', usage_id, company_id, count(*) FROM usage_data GROUP BY ALL
    ) logs
)
SELECT source_name, row_id, reasons, if(reasons = 'unique', copies - 1, copies) AS removed_rows FROM assessed
WHERE reasons <> ''
UNION ALL
SELECT 'customer_data', row_id, 'accepted_values', 1 FROM bad_customers
