-- amounts: current_mrr
WITH dated AS (
    SELECT *, coalesce(subscription_start_date, created_at::DATE) AS effective_date FROM stg_subscription_events
), standing_notices AS (
    SELECT company_id FROM dated notice
    WHERE event_type = 'cancellation_scheduled' AND created_at IS NOT NULL
      AND NOT EXISTS (FROM dated later
                      WHERE later.company_id = notice.company_id AND later.event_type IN ('renewal', 'reactivation')
                        AND later.effective_date > notice.created_at::DATE)
), bills_in_force AS (
    SELECT company_id, sub_end_date AS paid_until FROM dated
    WHERE event_type IN ('converted', 'renewal', 'upgrade', 'downgrade', 'reactivation') AND sub_end_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY effective_date DESC, created_at DESC, subscription_event_id DESC) = 1
)
SELECT customer_success_owner, company_id, company_name, current_billing_period, current_mrr, paid_until,
       paid_until - DATE '2026-06-30' AS days_left,
       EXISTS (FROM standing_notices notice WHERE notice.company_id = health.company_id) AS has_given_notice,
       (flag_past_due OR flag_no_recent_engagement OR flag_low_sustained_engagement) IS TRUE AS is_at_risk
FROM rpt_customer_health health
JOIN bills_in_force USING (company_id)
WHERE days_left BETWEEN 0 AND 90
