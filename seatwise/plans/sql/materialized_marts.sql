SELECT 'dim_customers' AS relation, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'fct_subscription_events', count(*) FROM fct_subscription_events
UNION ALL SELECT 'fct_usage_events', count(*) FROM fct_usage_events
UNION ALL SELECT 'fct_mrr_monthly', count(*) FROM fct_mrr_monthly
UNION ALL SELECT 'rpt_trial_activation', count(*) FROM rpt_trial_activation
UNION ALL SELECT 'rpt_churn_signals', count(*) FROM rpt_churn_signals
UNION ALL SELECT 'rpt_expansion_candidates', count(*) FROM rpt_expansion_candidates
UNION ALL SELECT 'rpt_customer_health', count(*) FROM rpt_customer_health
