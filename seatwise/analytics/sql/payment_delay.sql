-- amounts: collected_gbp
SELECT date_trunc('month', payment_date)::DATE AS payment_month, billing_period, count(*) AS payments,
       ifnull(sum(invoice_amount_gbp), 0) AS collected_gbp, count(*) FILTER (delay > 0) AS late_payments,
       avg(delay) AS mean_delay_days, median(delay) AS median_delay_days, max(delay) AS max_delay_days
FROM (SELECT DISTINCT *, payment_date - subscription_start_date AS delay FROM stg_subscription_events)
WHERE payment_status = 'paid' AND payment_date IS NOT NULL
GROUP BY payment_month, billing_period
