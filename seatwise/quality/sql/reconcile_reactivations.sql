-- amounts: current_mrr
SELECT company_id, subscription_status, churn_type, churn_date, current_mrr, reactivation_date,
       (reactivation_date >= churn_date) IS TRUE AS is_explained
FROM dim_customers
NATURAL LEFT JOIN (
    SELECT company_id, max(effective_date) AS reactivation_date
    FROM int_mrr_change_events WHERE event_type = 'reactivation' GROUP BY company_id
)
WHERE churn_type IS NOT NULL AND NOT has_churned
