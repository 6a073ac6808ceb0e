WITH settled AS (
    SELECT DISTINCT ON (company_id, updated_at) *
    FROM customer_versions WHERE updated_at IS NOT NULL ORDER BY update_id DESC NULLS LAST
),
runs AS (
    SELECT *, lead(updated_at, 1, 'infinity') OVER in_order AS next_at,
           row_number() OVER in_order - row_number() OVER among_equals AS run
    FROM settled
    WINDOW in_order AS (PARTITION BY company_id ORDER BY updated_at),
           among_equals AS (PARTITION BY company_id, is_deleted, subscription_status, current_plan_name,
                            current_seat_count,
                                         customer_success_owner ORDER BY updated_at)
)
SELECT company_id, min(updated_at) AS valid_from, nullif(max(next_at), 'infinity') AS valid_to,
       valid_to IS NULL AS is_current,
       subscription_status, current_plan_name, current_seat_count, customer_success_owner
FROM runs
WHERE NOT is_deleted
GROUP BY company_id, run, subscription_status, current_plan_name, current_seat_count, customer_success_owner
