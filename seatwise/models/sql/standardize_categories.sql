SELECT subscription_event_id, event_type, plan_name, previous_plan_name, billing_period, currency, payment_status
FROM stg_subscription_events
