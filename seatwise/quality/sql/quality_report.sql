WITH row_keys (relation, column_name) AS (
    VALUES ('stg_customers', 'company_id'), ('stg_subscription_events', 'subscription_event_id'),
           ('stg_usage_events', 'usage_id'), ('dim_customers', 'company_id'),
           ('fct_subscription_events', 'subscription_event_id'), ('fct_usage_events', 'usage_id'),
           ('fct_mrr_monthly', 'month_end'), ('rpt_trial_activation', 'company_id'),
           ('rpt_churn_signals', 'company_id'),
           ('rpt_expansion_candidates', 'company_id'), ('rpt_customer_health', 'company_id')
),
suite AS (
    SELECT unnest(['unique', 'not_null']) AS check_name, * FROM row_keys
    UNION ALL VALUES
        ('not_null', 'stg_subscription_events', 'company_id'), ('not_null', 'stg_usage_events', 'company_id'),
        ('not_null', 'dim_customers', 'current_mrr'), ('not_null', 'fct_mrr_monthly', 'mrr'),
        ('accepted_values', 'stg_customers', 'industry'), ('accepted_values', 'stg_customers', 'subscription_status'),
        ('accepted_values', 'stg_customers', 'current_plan_name'),
        ('accepted_values', 'stg_subscription_events', 'event_type'),
        ('accepted_values', 'stg_usage_events', 'usage_category'),
        ('relationships', 'stg_subscription_events', 'company_id'), ('relationships', 'stg_usage_events', 'company_id'),
        ('post_trial_usage', 'fct_usage_events', 'is_post_trial_unconverted_usage'),
        ('single_currency', 'fct_subscription_events', 'currency')
),
found AS (
    SELECT 'unique' AS check_name, relation, column_name FROM check_unique
    UNION ALL SELECT 'not_null', relation, column_name FROM check_not_null
    UNION ALL SELECT 'accepted_values', relation, column_name FROM check_accepted_values
    UNION ALL SELECT 'relationships', relation, column_name FROM check_relationships
    UNION ALL SELECT 'post_trial_usage', 'fct_usage_events', 'is_post_trial_unconverted_usage'
    FROM check_post_trial_usage
    UNION ALL SELECT 'single_currency', 'fct_subscription_events', 'currency' FROM check_single_currency
)
SELECT suite.*, if(suite.check_name = 'single_currency', 'warn', 'error') AS severity,
       count(found.relation) AS failures,
       if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM suite NATURAL LEFT JOIN found
GROUP BY 1, 2, 3
