-- amounts: dropped_credits
SELECT kept_usage_id, company_id, usage_at, dropped_rows,
       ifnull(array_to_string([id FOR id IN ids IF id <> kept_usage_id], ','), '') AS dropped_ids,
       credit_amount::DECIMAL(28, 2) * dropped_rows AS dropped_credits, spread_seconds
FROM (
    SELECT company_id, usage_at, credit_amount,
           arg_min(usage_id, event_instance_number) AS kept_usage_id,
           count(*) FILTER (is_probable_duplicate) AS dropped_rows,
           list(DISTINCT usage_id ORDER BY usage_id) AS ids,
           date_sub('second', min(created_at), max(created_at)) AS spread_seconds
    FROM stg_usage_events
    GROUP BY company_id, usage_at, credit_amount, usage_category, user_count_in_event
)
WHERE dropped_rows > 0
