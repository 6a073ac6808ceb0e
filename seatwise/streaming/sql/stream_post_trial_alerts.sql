-- amounts: credits
SELECT company_id, trial_end_date, count(*) AS events, ifnull(sum(credit_amount), 0) AS credits,
       min(usage_at) AS first_usage_at, max(usage_at) AS last_usage_at
FROM check_post_trial_usage
GROUP BY company_id, trial_end_date
