-- amounts: credits
SELECT usage_at::DATE AS usage_date, usage_category, count(*) AS events, ifnull(sum(credit_amount), 0) AS credits,
       max(user_count_in_event) AS peak_users
FROM stream_usage_fact
WHERE usage_at IS NOT NULL
GROUP BY usage_date, usage_category
