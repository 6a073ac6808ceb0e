SELECT company_id, ever_converted FROM dim_customers
