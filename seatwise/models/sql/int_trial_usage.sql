-- amounts: trial_credits
SELECT trial.company_id, totals.*
FROM int_trial_periods trial, LATERAL (
    SELECT count(*) AS trial_usage_events,
           ifnull(round(sum(credit_amount), 1), 0) AS trial_credits,
           count(DISTINCT usage_category) AS trial_categories_touched
    FROM stg_usage_events
    WHERE company_id = trial.company_id
      AND event_instance_number = 1
      AND usage_at BETWEEN trial.trial_started_at::DATE AND trial.trial_end_date + 1
) totals
