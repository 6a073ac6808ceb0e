SELECT subscription_event_id, company_id, event_type,
       row_number() OVER alike AS event_instance_number, row_number() OVER alike > 1 AS is_probable_duplicate
FROM stg_subscription_events
WINDOW alike AS (
    PARTITION BY company_id, event_type, plan_name, previous_plan_name, payment_date, subscription_start_date,
                 sub_end_date, trial_end_date, billing_period, seat_count, monthly_recurring_revenue, invoice_amount,
                 currency, payment_status
    ORDER BY created_at NULLS LAST, subscription_event_id
)
