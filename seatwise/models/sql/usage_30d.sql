-- amounts: credits_30d
SELECT company_id, count(*) AS events_30d, count(DISTINCT usage_date) AS active_days_30d,
       ifnull(round(sum(credit_amount), 1), 0) AS credits_30d, max(user_count_in_event) AS max_concurrent_users_30d
FROM fct_usage_events
WHERE company_id IS NOT NULL AND usage_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
GROUP BY company_id
