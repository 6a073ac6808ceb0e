-- amounts: trial_credits
SELECT company_id, sales_channel, has_cs_owner, trial.* EXCLUDE (company_id, trial_started_at, trial_end_date),
       (SELECT arg_max(label, lowest)
        FROM (VALUES (0, '0'), (1, '1-3'), (4, '4-6'), (7, '7-10'), (11, '11+')) bands (lowest, label)
        WHERE lowest <= trial.trial_usage_events) AS trial_usage_band,
       trial.trial_active_days >= 4 AND trial.trial_categories_touched >= 3 AS is_activated,
       ever_converted
FROM trial_engagement trial JOIN dim_customers USING (company_id)
