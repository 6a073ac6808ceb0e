-- amounts: monthly_recurring_revenue, invoice_amount
SELECT line_id,
       is_rejected,
       field['subscription_event_id']::BIGINT AS subscription_event_id,
       field['company_id']::BIGINT AS company_id,
       field['event_type'] AS event_type,
       field['plan_name'] AS plan_name,
       field['previous_plan_name'] AS previous_plan_name,
       field['payment_date']::DATE AS payment_date,
       field['subscription_start_date']::DATE AS subscription_start_date,
       field['sub_end_date']::DATE AS sub_end_date,
       field['trial_end_date']::DATE AS trial_end_date,
       field['billing_period'] AS billing_period,
       field['seat_count']::BIGINT AS seat_count,
       field['monthly_recurring_revenue']::DECIMAL(18, 2) AS monthly_recurring_revenue,
       field['invoice_amount']::DECIMAL(18, 2) AS invoice_amount,
       field['currency'] AS currency,
       field['payment_status'] AS payment_status,
       field['created_at']::TIMESTAMP AS created_at
FROM delivered_lines
WHERE source_name = 'subscription_events'
