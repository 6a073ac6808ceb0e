-- amounts: mrr
SELECT month_end, company_id, new_mrr AS mrr, effective_date, subscription_event_id
FROM month_end_levels
WHERE month_end >= DATE '2023-07-31'
