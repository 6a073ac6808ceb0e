-- The columns of the three extracts and their types.
SELECT 'customer_data' AS source_name, column_name, column_type FROM (DESCRIBE customer_data)
UNION ALL SELECT 'subscription_events', column_name, column_type FROM (DESCRIBE subscription_events)
UNION ALL SELECT 'usage_data', column_name, column_type FROM (DESCRIBE usage_data)
