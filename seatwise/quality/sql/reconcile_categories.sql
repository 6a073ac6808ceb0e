SELECT source_name, column_name, cleaned_value, count(DISTINCT raw) AS raw_spellings, count(*) AS row_count,
       count(*) FILTER (raw <> cleaned_value) AS changed_rows
FROM (
    SELECT *, title_case(raw) AS cleaned_value FROM raw_cells
    WHERE column_name IN ('industry', 'current_plan_name', 'plan_name', 'previous_plan_name', 'usage_category')
    UNION ALL
    SELECT *, lower(trim(raw)) FROM raw_cells
    WHERE column_name IN ('subscription_status', 'sales_channel', 'event_type', 'billing_period', 'payment_status',
                          'source_system')
    UNION ALL
    SELECT *, upper(trim(raw)) FROM raw_cells WHERE column_name = 'currency'
)
GROUP BY source_name, column_name, cleaned_value
