WITH loaded AS (
    SELECT *, date_trunc('month', usage_at)::DATE AS usage_month,
           CASE WHEN created_at >= DATE '2026-07-01' THEN 3 WHEN created_at >= DATE '2026-06-01'
               THEN 2 ELSE 1 END AS load
    FROM stg_usage_events
),
events_after_batch AS (
    SELECT batch_number, usage_month, count(*) FILTER (load = batch_number) AS rows_in,
           min(load) AS first_load, arg_min(load, event_instance_number) AS winning_load
    FROM (SELECT *, unnest(generate_series(load, 3)) AS batch_number FROM loaded)
    GROUP BY batch_number, usage_month, company_id, usage_at, credit_amount, usage_category, user_count_in_event
)
SELECT batch_number, usage_month, sum(e.rows_in)::BIGINT AS rows_in,
       count(*) FILTER (first_load = batch_number) AS inserted,
       count(*) FILTER (first_load < batch_number AND winning_load = batch_number) AS replaced,
       sum(e.rows_in)::BIGINT - inserted - replaced AS discarded, count(*) AS rows_after
FROM events_after_batch e
GROUP BY batch_number, usage_month
HAVING sum(e.rows_in) > 0
