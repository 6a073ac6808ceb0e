SELECT company_id, first_paid_date, churn_date, tenure_months_at_churn FROM dim_customers WHERE has_churned
