-- The snapshot and its change feed, cleaned alike. A snapshot row has no update id.
SELECT *, false AS is_deleted FROM stg_customers
UNION ALL BY NAME
SELECT *, customer_success_owner IS NOT NULL AS has_cs_owner
FROM (
    SELECT * EXCLUDE (synced_at) REPLACE (
        title_case(industry) AS industry,
        title_case(current_plan_name) AS current_plan_name,
        lower(trim(subscription_status)) AS subscription_status,
        lower(trim(sales_channel)) AS sales_channel,
        nullif(trim(region), '') AS region,
        nullif(trim(customer_success_owner), '') AS customer_success_owner)
    FROM customer_updates
)
