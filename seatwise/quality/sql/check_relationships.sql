SELECT relation, 'company_id' AS column_name, row_id, company_id
FROM (
    SELECT 'stg_subscription_events' AS relation, subscription_event_id AS row_id, company_id FROM subscription_events
    UNION ALL SELECT 'stg_usage_events', usage_id, company_id FROM usage_data
) ANTI JOIN customer_data USING (company_id)
WHERE company_id IS NOT NULL
