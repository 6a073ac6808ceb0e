SELECT engagement_band, count(*) AS customers, count(*) FILTER (is_voluntary_churn) AS voluntary_churners,
       voluntary_churners / customers AS voluntary_churn_rate, count(cancellation_scheduled_date) AS gave_notice,
       count(cancellation_scheduled_date) FILTER (churn_type IS NULL) AS stayed_after_notice,
       median(days_cancellation_to_churn) AS median_notice_days
FROM rpt_churn_signals
GROUP BY engagement_band
