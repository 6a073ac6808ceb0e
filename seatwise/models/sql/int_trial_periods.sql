SELECT DISTINCT ON (company_id) company_id, created_at AS trial_started_at, trial_end_date
FROM stg_subscription_events
WHERE event_type = 'trial_start'
ORDER BY created_at NULLS LAST, subscription_event_id
