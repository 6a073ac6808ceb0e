WITH stored AS (
    SELECT 'customer_data' AS source_name, company_id AS id, [UNPACK(COLUMNS(*)::TEXT)] AS fields FROM customer_data
    UNION SELECT 'subscription_events', subscription_event_id, [UNPACK(COLUMNS(*)::TEXT)] FROM subscription_events
    UNION SELECT 'usage_data', usage_id, [UNPACK(COLUMNS(*)::TEXT)] FROM usage_data
),
delivered AS (
    SELECT 'customer_data' AS source_name, line_id, company_id AS id, [UNPACK(COLUMNS(*)::TEXT)] AS fields
    FROM csv_customers
    UNION ALL SELECT 'subscription_events', line_id, subscription_event_id, [UNPACK(COLUMNS(*)::TEXT)]
    FROM csv_subscription_events
    UNION ALL SELECT 'usage_data', line_id, usage_id, [UNPACK(COLUMNS(*)::TEXT)] FROM csv_usage
),
tallies AS (
    SELECT source_name, 'stored' AS tally FROM stored
    UNION ALL SELECT source_name, if(id IS NULL, 'set_aside', 'usable') FROM delivered
    UNION ALL
    SELECT source_name,
           CASE WHEN stored.id IS NULL THEN 'inserted'
                WHEN [ifnull(f, '') FOR f IN stored.fields] = [ifnull(f, '') FOR f IN newest.fields[3:]]
                    THEN 'unchanged'
                ELSE 'updated' END
    FROM (SELECT DISTINCT ON (source_name, id) * FROM delivered WHERE id IS NOT NULL ORDER BY line_id DESC) newest
    LEFT JOIN stored USING (source_name, id)
)
SELECT source_name, count(*) FILTER (tally = 'stored') AS stored_rows,
       count(*) FILTER (tally IN ('set_aside', 'usable')) AS delivered_rows,
       count(*) FILTER (tally = 'set_aside') AS set_aside_rows, count(*) FILTER (tally = 'inserted') AS inserted,
       count(*) FILTER (tally = 'updated') AS updated, count(*) FILTER (tally = 'unchanged') AS unchanged,
       stored_rows + inserted AS final_rows
FROM (SELECT DISTINCT source_name FROM declared_columns) LEFT JOIN tallies USING (source_name)
GROUP BY source_name
