-- amounts: mrr, credits_30d
SELECT month_end, state.company_id, mrr,
       count(*) FILTER (usage_date > month_end - 30) AS events_30d,
       count(DISTINCT usage_date) FILTER (usage_date > month_end - 30) AS active_days_30d,
       ifnull(sum(credit_amount) FILTER (usage_date > month_end - 30), 0) AS credits_30d,
       ifnull(max(user_count_in_event) FILTER (usage_date > month_end - 30), 0) AS max_concurrent_users_30d,
       month_end - max(usage_date) AS days_since_last_usage,
       (days_since_last_usage <= 60) IS NOT TRUE AS flag_no_recent_engagement
FROM mrr_state_at_month_end state
LEFT JOIN fct_usage_events used ON used.company_id = state.company_id AND usage_date <= month_end
WHERE state.company_id IS NOT NULL AND mrr > 0
GROUP BY month_end, state.company_id, mrr
