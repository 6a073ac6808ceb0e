-- amounts: current_mrr, month_end_mrr, difference
SELECT company_id, current_mrr, month_end_mrr, ifnull(current_mrr, 0) - ifnull(month_end_mrr, 0) AS difference,
       is_known_customer
FROM (
    SELECT company_id, customer.company_id IS NOT NULL AS is_known_customer,
           if(is_known_customer, customer.current_mrr, 0) AS current_mrr,
           if(month_end IS NULL, 0, mrr) AS month_end_mrr
    FROM dim_customers customer
    FULL JOIN (FROM mrr_state_at_month_end WHERE month_end = DATE '2026-06-30') USING (company_id)
)
WHERE current_mrr IS DISTINCT FROM month_end_mrr
