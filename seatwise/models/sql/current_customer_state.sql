-- amounts: current_mrr
SELECT company_id, subscription_status, has_churned, current_mrr FROM dim_customers
