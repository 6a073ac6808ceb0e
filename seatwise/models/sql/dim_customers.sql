-- amounts: trial_credits, current_mrr
SELECT company_id, company_name, industry, region, organisation_size_band, sales_channel, customer_success_owner,
       has_cs_owner, subscription_status, current_plan_name, current_seat_count, trial_start_date,
       trial_end_date, trial_usage_events, trial_credits, trial_categories_touched,
       int_conversions.company_id IS NOT NULL AS ever_converted,
       first_paid_date, first_paid_plan, first_billing_period,
       first_paid_date - trial_start_date AS days_to_convert,
       subscription_status IN ('voluntary_churn', 'delinquent_churn') AS has_churned,
       churn_type, churn_date,
       if(has_churned, round((churn_date - first_paid_date) / 30.44, 1), NULL) AS tenure_months_at_churn,
       if(ever_converted AND NOT has_churned, current_mrr, 0) AS current_mrr,
       current_billing_period
FROM stg_customers
NATURAL LEFT JOIN int_trial_periods
NATURAL LEFT JOIN int_trial_usage
NATURAL LEFT JOIN int_conversions
NATURAL LEFT JOIN int_churns
NATURAL LEFT JOIN int_latest_mrr
