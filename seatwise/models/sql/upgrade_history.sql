SELECT company_id, count(if(event_type = 'upgrade', 1, NULL)) AS previous_upgrades
FROM stg_subscription_events
GROUP BY company_id
