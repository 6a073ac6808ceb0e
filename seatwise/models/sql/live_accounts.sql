-- The customers that still have access.
SELECT * FROM dim_customers WHERE subscription_status IN ('active', 'past_due', 'paused')
