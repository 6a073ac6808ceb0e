-- amounts: first_mrr
SELECT DISTINCT ON (company_id)
       company_id, subscription_start_date AS first_paid_date, plan_name AS first_paid_plan,
       billing_period AS first_billing_period, monthly_recurring_revenue_gbp AS first_mrr,
       seat_count AS first_paid_seats
FROM stg_subscription_events
WHERE event_type = 'converted'
ORDER BY subscription_start_date NULLS LAST, created_at NULLS LAST, subscription_event_id
