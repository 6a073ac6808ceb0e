SELECT company_id, is_voluntary_churn, days_cancellation_to_churn FROM rpt_churn_signals
