-- amounts: credit_amount
SELECT usage_id, company_id, usage_at, credit_amount, usage_category, trial_end_date
FROM fct_usage_events JOIN int_trial_periods USING (company_id)
WHERE is_post_trial_unconverted_usage
