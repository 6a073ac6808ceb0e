SELECT company_id, flag_low_sustained_engagement, flag_past_due FROM rpt_customer_health
