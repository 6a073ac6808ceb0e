-- amounts: monthly_recurring_revenue, monthly_recurring_revenue_gbp, invoice_amount, invoice_amount_gbp
SELECT subscription_event_id, currency, COLUMNS('^(monthly_recurring_revenue|invoice_amount)')
FROM fct_subscription_events
