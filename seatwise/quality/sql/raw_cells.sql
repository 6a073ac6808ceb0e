-- Every cell of the three extracts, as text.
FROM (SELECT 'customer_data' AS source_name, COLUMNS(*)::TEXT FROM customer_data)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE source_name)))
UNION ALL
FROM (SELECT 'subscription_events' AS source_name, COLUMNS(*)::TEXT FROM subscription_events)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE source_name)))
UNION ALL
FROM (SELECT 'usage_data' AS source_name, COLUMNS(*)::TEXT FROM usage_data)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE source_name)))
