SELECT DISTINCT ON (company_id) company_id, created_at::DATE AS cancellation_scheduled_date
FROM dim_customers JOIN stg_subscription_events USING (company_id)
WHERE ever_converted AND event_type = 'cancellation_scheduled' AND created_at::DATE <= ifnull(churn_date, 'infinity')
ORDER BY created_at DESC
