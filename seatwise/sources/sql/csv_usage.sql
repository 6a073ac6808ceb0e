-- amounts: credit_amount
SELECT line_id,
       is_rejected,
       field['usage_id']::BIGINT AS usage_id,
       field['company_id']::BIGINT AS company_id,
       field['usage_datetime']::TIMESTAMP AS usage_datetime,
       field['credit_amount']::DECIMAL(18, 2) AS credit_amount,
       field['usage_category'] AS usage_category,
       field['usage_subcategory'] AS usage_subcategory,
       field['user_count_in_event']::BIGINT AS user_count_in_event,
       field['seat_count_at_time']::BIGINT AS seat_count_at_time,
       field['academic_period'] AS academic_period,
       field['source_system'] AS source_system,
       field['created_at']::TIMESTAMP AS created_at
FROM delivered_lines
WHERE source_name = 'usage_data'
