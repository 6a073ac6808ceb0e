-- One build in which a failed relation holds back all that rest on it.
WITH blocks (blocker, pattern) AS (
    VALUES ('stg_subscription_events', '(int|dim|fct|rpt)_.*'),
           ('stg_usage_events', 'int_trial_usage|dim_customers|fct_usage_events|rpt_.*'),
           ('stg_customers', 'dim_customers|rpt_.*'),
           ('fct_usage_events', 'rpt_.*'),
           ('dim_customers', 'rpt_(churn_signals|expansion_candidates|customer_health)'),
           ('fct_subscription_events', 'rpt_(churn_signals|expansion_candidates|customer_health)')
),
gated AS (
    SELECT *, EXISTS (FROM blocks JOIN build_outcomes upstream ON upstream.relation = blocker
                      WHERE upstream.failed_checks > 0 AND regexp_full_match(built.relation, pattern)) AS is_skipped
    FROM build_outcomes built
)
SELECT relation,
       CASE WHEN is_skipped THEN 'skipped' WHEN failed_checks > 0 THEN 'failed'
            WHEN warned_checks > 0 THEN 'warned' ELSE 'passed' END AS status,
       if(is_skipped, NULL, row_count) AS row_count,
       if(is_skipped, NULL, failed_checks) AS failed_checks
FROM gated
