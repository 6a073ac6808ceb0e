SELECT company_id, events_per_month, engagement_band FROM rpt_churn_signals
