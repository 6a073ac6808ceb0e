SELECT company_id, last_usage_at, days_since_last_usage, flag_no_recent_engagement FROM rpt_customer_health
