SELECT company_id, trial_start_date, first_paid_date, days_to_convert FROM dim_customers WHERE ever_converted
