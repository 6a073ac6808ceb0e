-- amounts: trial_credits
SELECT *
FROM int_trial_periods trial, LATERAL (
    SELECT count(*) AS trial_usage_events,
           ifnull(round(sum(credit_amount), 1), 0) AS trial_credits,
           count(DISTINCT usage_category) AS trial_categories_touched,
           count(DISTINCT usage_date) AS trial_active_days
    FROM fct_usage_events
    WHERE company_id = trial.company_id AND usage_date BETWEEN trial.trial_started_at::DATE AND trial.trial_end_date
)
