-- The event that last billed each company.
SELECT DISTINCT ON (company_id)
       company_id, subscription_event_id, monthly_recurring_revenue_gbp AS current_mrr,
       billing_period AS current_billing_period, plan_name AS latest_billed_plan, created_at::DATE AS mrr_as_of_date
FROM stg_subscription_events
WHERE event_type IN ('converted', 'renewal', 'upgrade', 'downgrade', 'reactivation')
ORDER BY created_at DESC NULLS LAST, subscription_event_id DESC
