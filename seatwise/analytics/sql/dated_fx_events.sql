-- amounts: gbp_rate, mrr_gbp, invoice_gbp
SELECT subscription_event_id, company_id, currency, event_date, rate_date, rate AS gbp_rate,
       round(monthly_recurring_revenue::DECIMAL(24, 2) * rate, 2) AS mrr_gbp,
       round(invoice_amount::DECIMAL(24, 2) * rate, 2) AS invoice_gbp
FROM (
    SELECT DISTINCT ON (subscription_event_id) e.*, fx.rate_date,
           ifnull(fx.gbp_rate, if(e.currency = 'EUR', 0.86, 1.00)) AS rate
    FROM (SELECT *, ifnull(subscription_start_date, created_at::DATE) AS event_date FROM stg_subscription_events) e
    LEFT JOIN fx_rates fx
           ON fx.currency = e.currency AND fx.currency <> 'GBP' AND fx.gbp_rate IS NOT NULL
               AND fx.rate_date <= e.event_date
    ORDER BY fx.rate_date DESC, fx.published_at DESC
)
