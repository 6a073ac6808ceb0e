-- amounts: credit_amount
SELECT *, row_number() OVER same_event AS event_instance_number, event_instance_number > 1 AS is_probable_duplicate
FROM (
    SELECT * REPLACE (
        title_case(usage_category) AS usage_category,
        lower(trim(source_system)) AS source_system,
        nullif(trim(usage_subcategory), '') AS usage_subcategory
    ) RENAME (usage_datetime AS usage_at)
    FROM usage_data
)
WINDOW same_event AS (
    PARTITION BY company_id, usage_at, credit_amount, usage_category, user_count_in_event
    ORDER BY created_at NULLS LAST, usage_id
)
