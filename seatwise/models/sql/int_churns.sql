-- amounts: mrr_at_churn
SELECT DISTINCT ON (company_id)
       company_id, event_type AS churn_type, effective_date AS churn_date, monthly_recurring_revenue_gbp AS mrr_at_churn
FROM level_changes
WHERE is_churn
ORDER BY created_at DESC NULLS LAST, subscription_event_id DESC
