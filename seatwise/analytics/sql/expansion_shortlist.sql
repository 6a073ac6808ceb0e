-- amounts: current_mrr
SELECT customer_success_owner,
       row_number() OVER (PARTITION BY customer_success_owner ORDER BY current_mrr DESC NULLS LAST,
                          company_id) AS priority,
       company_id, ready.company_name, ready.current_plan_name, current_mrr, plan_capacity_utilisation, events_30d
FROM rpt_expansion_candidates ready JOIN stg_customers USING (company_id)
WHERE flag_expansion_ready
QUALIFY priority <= 10
