-- amounts: monthly_recurring_revenue, monthly_recurring_revenue_gbp, invoice_amount, invoice_amount_gbp
SELECT * EXCLUDE (invoice_amount, currency, payment_status, created_at, monthly_recurring_revenue_gbp,
                  invoice_amount_gbp),
       monthly_recurring_revenue_gbp, invoice_amount, invoice_amount_gbp, currency, payment_status, created_at
FROM stg_subscription_events
