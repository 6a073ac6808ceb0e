SELECT company_id, subscription_status, implied_status, last_event_type, last_event_at
FROM stg_customers
LEFT JOIN (
    SELECT DISTINCT ON (company_id) company_id, event_type AS last_event_type, created_at AS last_event_at,
           CASE WHEN event_type = 'trial_start' THEN 'trial'
                WHEN event_type IN ('converted', 'renewal', 'upgrade', 'downgrade', 'reactivation', 'payment_recovered')
                    THEN 'active'
                WHEN event_type = 'payment_failed' THEN 'past_due'
                WHEN event_type IN ('voluntary_churn', 'delinquent_churn') THEN event_type END AS implied_status
    FROM stg_subscription_events
    WHERE implied_status IS NOT NULL
    ORDER BY created_at DESC NULLS LAST, subscription_event_id DESC
) USING (company_id)
WHERE subscription_status IS DISTINCT FROM implied_status
  AND (subscription_status = 'paused' AND implied_status = 'active') IS NOT TRUE
