SELECT company_id, count(*) AS events_post_conversion, count(DISTINCT usage_date) AS active_days_post_conversion
FROM dim_customers JOIN fct_usage_events USING (company_id)
WHERE usage_date BETWEEN first_paid_date AND ifnull(churn_date, DATE '2026-06-30')
GROUP BY company_id
