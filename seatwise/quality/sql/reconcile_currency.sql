-- amounts: invoiced_native, invoiced_gbp, closing_mrr_native, closing_mrr_gbp
SELECT *
FROM (
    SELECT currency, count(*) AS event_rows, count(DISTINCT company_id) AS companies,
           ifnull(sum(invoice_amount), 0) AS invoiced_native, ifnull(sum(invoice_amount_gbp), 0) AS invoiced_gbp
    FROM fct_subscription_events
    GROUP BY currency
) invoiced, LATERAL (
    SELECT ifnull(sum(if(is_churn, 0, monthly_recurring_revenue)), 0) AS closing_mrr_native,
           ifnull(sum(new_mrr), 0) AS closing_mrr_gbp
    FROM month_end_levels
    WHERE month_end = DATE '2026-06-30' AND currency IS NOT DISTINCT FROM invoiced.currency
)
