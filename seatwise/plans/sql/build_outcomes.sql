-- Each relation's rows, and its failing and warning checks, after a build that nothing stops.
SELECT relation, row_count,
       count(*) FILTER (status = 'fail') AS failed_checks, count(*) FILTER (status = 'warn') AS warned_checks
FROM (FROM published_views UNION ALL FROM materialized_marts) LEFT JOIN quality_report USING (relation)
GROUP BY relation, row_count
