SELECT 'stg_customers' AS relation, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_subscription_events', count(*) FROM stg_subscription_events
UNION ALL SELECT 'stg_usage_events', count(*) FROM stg_usage_events
UNION ALL SELECT 'int_trial_periods', count(*) FROM int_trial_periods
UNION ALL SELECT 'int_trial_usage', count(*) FROM int_trial_usage
UNION ALL SELECT 'int_conversions', count(*) FROM int_conversions
UNION ALL SELECT 'int_churns', count(*) FROM int_churns
UNION ALL SELECT 'int_mrr_change_events', count(*) FROM int_mrr_change_events
UNION ALL SELECT 'int_latest_mrr', count(*) FROM int_latest_mrr
