-- The identifying column of every row of the checked relations, as text.
SELECT 'stg_customers' AS relation, 'company_id' AS column_name, company_id::TEXT AS key_value FROM stg_customers
UNION ALL SELECT 'stg_subscription_events', 'subscription_event_id', subscription_event_id::TEXT
FROM stg_subscription_events
UNION ALL SELECT 'stg_usage_events', 'usage_id', usage_id::TEXT FROM stg_usage_events
UNION ALL SELECT 'dim_customers', 'company_id', company_id::TEXT FROM dim_customers
UNION ALL SELECT 'fct_subscription_events', 'subscription_event_id', subscription_event_id::TEXT
FROM fct_subscription_events
UNION ALL SELECT 'fct_usage_events', 'usage_id', usage_id::TEXT FROM fct_usage_events
UNION ALL SELECT 'fct_mrr_monthly', 'month_end', month_end::TEXT FROM fct_mrr_monthly
UNION ALL SELECT 'rpt_trial_activation', 'company_id', company_id::TEXT FROM rpt_trial_activation
UNION ALL SELECT 'rpt_churn_signals', 'company_id', company_id::TEXT FROM rpt_churn_signals
UNION ALL SELECT 'rpt_expansion_candidates', 'company_id', company_id::TEXT FROM rpt_expansion_candidates
UNION ALL SELECT 'rpt_customer_health', 'company_id', company_id::TEXT FROM rpt_customer_health
