SELECT *, raw_rows = staged_rows AND staged_rows = mart_rows + duplicates_removed AS is_balanced
FROM (
    SELECT 'customer_data', count(*), count(DISTINCT company_id), (SELECT count(*) FROM stg_customers), 0,
           (SELECT count(*) FROM dim_customers)
    FROM customer_data
    UNION ALL
    SELECT 'subscription_events', count(*), count(DISTINCT subscription_event_id),
           (SELECT count(*) FROM stg_subscription_events), 0, (SELECT count(*) FROM fct_subscription_events)
    FROM subscription_events
    UNION ALL
    SELECT 'usage_data', count(*), count(DISTINCT usage_id), (SELECT count(*) FROM stg_usage_events),
           (SELECT count(*) FROM stg_usage_events WHERE is_probable_duplicate), (SELECT count(*) FROM fct_usage_events)
    FROM usage_data
) counts (source_name, raw_rows, distinct_ids, staged_rows, duplicates_removed, mart_rows)
