SELECT * EXCLUDE (created_at, updated_at), customer_success_owner IS NOT NULL AS has_cs_owner, created_at, updated_at
FROM (
    SELECT * REPLACE (
        title_case(industry) AS industry,
        title_case(current_plan_name) AS current_plan_name,
        lower(trim(subscription_status)) AS subscription_status,
        lower(trim(sales_channel)) AS sales_channel,
        nullif(trim(region), '') AS region,
        nullif(trim(customer_success_owner), '') AS customer_success_owner)
    FROM customer_data
)
