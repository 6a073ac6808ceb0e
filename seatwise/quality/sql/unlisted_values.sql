-- Every staged row and checked column whose value is not an accepted one.
SELECT 'stg_customers' AS relation, 'industry' AS column_name, industry AS bad_value, company_id AS row_id
FROM stg_customers
WHERE industry NOT IN ('School', 'Private Education', 'Library', 'University', 'Training Provider', 'Further Education',
                       'Other')
UNION ALL
SELECT 'stg_customers', 'subscription_status', subscription_status, company_id
FROM stg_customers
WHERE subscription_status NOT IN ('trial', 'active', 'past_due', 'paused', 'voluntary_churn', 'delinquent_churn')
UNION ALL
SELECT 'stg_customers', 'current_plan_name', current_plan_name, company_id
FROM stg_customers
WHERE current_plan_name NOT IN ('Small', 'Medium', 'Large', 'Bespoke')
UNION ALL
SELECT 'stg_subscription_events', 'event_type', event_type, subscription_event_id
FROM stg_subscription_events
WHERE event_type NOT IN ('trial_start', 'converted', 'renewal', 'upgrade', 'downgrade', 'voluntary_churn',
                         'delinquent_churn',
                         'reactivation', 'payment_failed', 'payment_recovered', 'cancellation_scheduled')
UNION ALL
SELECT 'stg_usage_events', 'usage_category', usage_category, usage_id
FROM stg_usage_events
WHERE usage_category NOT IN ('Cognitive', 'Theoretical', 'Technical')
