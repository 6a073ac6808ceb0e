-- amounts: mrr_change
WITH bills AS (
    SELECT DISTINCT *, ifnull(subscription_start_date, created_at::DATE) AS event_date
    FROM stg_subscription_events
    WHERE event_type IN ('converted', 'renewal', 'upgrade', 'downgrade', 'reactivation')
      AND company_id IS NOT NULL AND event_date IS NOT NULL
),
steps AS (
    SELECT *, monthly_recurring_revenue_gbp - lag(monthly_recurring_revenue_gbp) OVER (
                  PARTITION BY company_id ORDER BY event_date, created_at NULLS FIRST, subscription_event_id) AS step
    FROM bills
)
SELECT event_type, previous_plan_name, plan_name, count(*) AS moves, count(DISTINCT company_id) AS companies,
       count(step) AS priced_moves, ifnull(sum(step), 0) AS mrr_change
FROM steps
WHERE event_type IN ('upgrade', 'downgrade')
GROUP BY event_type, previous_plan_name, plan_name
