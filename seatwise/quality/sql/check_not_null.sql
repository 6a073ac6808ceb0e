SELECT relation, column_name, key_value AS row_key FROM checked_keys WHERE key_value IS NULL
UNION ALL
SELECT 'stg_subscription_events', 'company_id', subscription_event_id::TEXT FROM subscription_events
WHERE company_id IS NULL
UNION ALL
SELECT 'stg_usage_events', 'company_id', usage_id::TEXT FROM usage_data WHERE company_id IS NULL
UNION ALL
SELECT 'dim_customers', 'current_mrr', company_id::TEXT FROM dim_customers WHERE current_mrr IS NULL
UNION ALL
SELECT 'fct_mrr_monthly', 'mrr', month_end::TEXT FROM fct_mrr_monthly WHERE mrr IS NULL
