WITH in_trial AS (
    SELECT company_id, trial_started_at, usage_at, usage_category
    FROM int_trial_periods JOIN stg_usage_events USING (company_id)
    WHERE usage_at::DATE BETWEEN trial_started_at::DATE AND trial_end_date
),
activated AS (
    SELECT * FROM in_trial
    WINDOW so_far AS (PARTITION BY company_id ORDER BY usage_at)
    QUALIFY count(DISTINCT usage_at::DATE) OVER so_far >= 4 AND count(DISTINCT usage_category) OVER so_far >= 3
)
SELECT company_id, trial_started_at, min(usage_at) AS activated_at,
       activated_at::DATE - trial_started_at::DATE AS trial_day
FROM activated
GROUP BY company_id, trial_started_at
