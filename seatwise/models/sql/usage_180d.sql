-- amounts: credits_180d
SELECT company_id, count(*) AS events_180d, count(DISTINCT usage_date) AS active_days_180d,
       ifnull(round(sum(credit_amount), 1), 0) AS credits_180d,
       max(user_count_in_event) AS max_concurrent_users_180d, max(usage_at) AS last_usage_at
FROM fct_usage_events
WHERE company_id IS NOT NULL AND usage_date >= DATE '2026-01-01'
GROUP BY company_id
