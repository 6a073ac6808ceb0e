SELECT company_id, usage_month::DATE AS usage_month,
       count(*) FILTER (is_churn IS NULL) AS unbilled_events, count(*) FILTER (is_churn) AS churned_events,
       count(*) FILTER (NOT is_churn) AS billed_events,
       count(*) FILTER (NOT is_churn AND excess > 0) AS over_seat_events,
       greatest(max(excess) FILTER (NOT is_churn), 0)::BIGINT AS max_excess_users
FROM (
    SELECT DISTINCT ON (usage_id) used.company_id, usage_month, is_churn,
           user_count_in_event::HUGEINT - seat_count AS excess
    FROM fct_usage_events used
    LEFT JOIN level_changes change ON change.company_id = used.company_id AND effective_date <= usage_date
    WHERE used.company_id IS NOT NULL AND usage_at IS NOT NULL
    ORDER BY standing DESC
)
GROUP BY 1, 2
