SELECT company_id, trial_active_days, trial_categories_touched, is_activated FROM rpt_trial_activation
