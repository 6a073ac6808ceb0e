SELECT company_id, count(currency) AS currencies
FROM (SELECT DISTINCT company_id, currency FROM stg_subscription_events)
GROUP BY company_id
HAVING currencies >= 2
