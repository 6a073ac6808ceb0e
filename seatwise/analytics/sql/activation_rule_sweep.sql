SELECT min_days, min_categories, count(*) FILTER (meets) AS activated,
       count(*) FILTER (meets AND ever_converted) AS activated_converted,
       avg(ever_converted::INT) FILTER (meets) AS conversion_if_activated,
       avg(ever_converted::INT) FILTER (NOT meets) AS conversion_otherwise,
       avg(meets::INT) FILTER (ever_converted) AS share_of_converters
FROM (
    SELECT *, trial_active_days >= min_days AND trial_categories_touched >= min_categories AS meets
    FROM (SELECT 1 + n // 3 AS min_days, 1 + n % 3 AS min_categories FROM range(24) rules (n))
    LEFT JOIN rpt_trial_activation ON true
)
GROUP BY min_days, min_categories
