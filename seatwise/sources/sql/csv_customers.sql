SELECT line_id,
       is_rejected,
       field['company_id']::BIGINT AS company_id,
       field['company_name'] AS company_name,
       field['industry'] AS industry,
       field['region'] AS region,
       field['trial_start_date']::DATE AS trial_start_date,
       field['subscription_status'] AS subscription_status,
       field['current_plan_name'] AS current_plan_name,
       field['current_seat_count']::BIGINT AS current_seat_count,
       field['organisation_size_band'] AS organisation_size_band,
       field['sales_channel'] AS sales_channel,
       field['customer_success_owner'] AS customer_success_owner,
       field['created_at']::TIMESTAMP AS created_at,
       field['updated_at']::TIMESTAMP AS updated_at
FROM delivered_lines
WHERE source_name = 'customer_data'
