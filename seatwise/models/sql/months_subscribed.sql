SELECT company_id,
       greatest(1, len(generate_series(date_trunc('month', first_paid_date), ifnull(churn_date, DATE '2026-06-30'),
                                       INTERVAL 1 MONTH))) AS months_subscribed
FROM dim_customers
WHERE ever_converted
