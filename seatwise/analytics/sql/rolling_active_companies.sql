SELECT activity_date,
       count(DISTINCT company_id) FILTER (active_day = activity_date) AS active_1d,
       count(DISTINCT company_id) FILTER (active_day > activity_date - 7) AS active_7d,
       count(DISTINCT company_id) AS active_30d,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS activity_date)
LEFT JOIN (SELECT DISTINCT company_id, usage_datetime::DATE AS active_day FROM usage_data)
       ON active_day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
