-- amounts: monthly_recurring_revenue, invoice_amount, monthly_recurring_revenue_gbp, invoice_amount_gbp
SELECT * EXCLUDE (rate) REPLACE (
           lower(trim(event_type)) AS event_type,
           lower(trim(billing_period)) AS billing_period,
           lower(trim(payment_status)) AS payment_status,
           upper(trim(currency)) AS currency,
           title_case(plan_name) AS plan_name,
           title_case(previous_plan_name) AS previous_plan_name),
       round(rate * monthly_recurring_revenue::DECIMAL(28, 2), 2) AS monthly_recurring_revenue_gbp,
       round(rate * invoice_amount::DECIMAL(28, 2), 2) AS invoice_amount_gbp
FROM (SELECT *, CASE WHEN upper(trim(currency)) = 'EUR' THEN 0.86 ELSE 1.00 END AS rate FROM subscription_events)
