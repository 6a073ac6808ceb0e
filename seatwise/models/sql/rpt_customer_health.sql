-- amounts: current_mrr, credits_180d
SELECT company_id, company_name, industry, sales_channel, subscription_status, current_plan_name, current_seat_count,
       current_mrr, current_billing_period, customer_success_owner,
       ifnull(events_180d, 0) AS events_180d, ifnull(credits_180d, 0) AS credits_180d, last_usage_at,
       DATE '2026-06-30' - last_usage_at::DATE AS days_since_last_usage,
       if(current_seat_count <> 0, round(ifnull(max_concurrent_users_180d, 0) / current_seat_count * 1000) / 1000,
          NULL) AS peak_user_utilisation_180d,
       (days_since_last_usage <= 60) IS NOT TRUE AS flag_no_recent_engagement,
       events_per_month, engagement_band, engagement_band = '<2' AS flag_low_sustained_engagement,
       subscription_status = 'past_due' AS flag_past_due,
       seat_utilisation_30d, events_30d, active_days_30d, flag_expansion_ready IS TRUE AS flag_expansion_ready
FROM live_accounts
NATURAL LEFT JOIN usage_180d
NATURAL LEFT JOIN engagement_bands
NATURAL LEFT JOIN (SELECT company_id, COLUMNS('_30d$'), flag_expansion_ready FROM rpt_expansion_candidates)
