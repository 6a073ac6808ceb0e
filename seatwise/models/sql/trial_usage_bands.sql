SELECT company_id, trial_usage_events, trial_usage_band FROM rpt_trial_activation
