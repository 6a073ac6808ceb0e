-- amounts: opening_mrr, new_mrr, reactivation_mrr, expansion_mrr, contraction_mrr, churned_mrr, closing_mrr
WITH levels AS (
    SELECT month_end, ifnull(new_mrr, 0) AS level,
           ifnull(lag(new_mrr) OVER (PARTITION BY company_id ORDER BY month_end), 0) AS level_before,
           min(month_end) FILTER (new_mrr > 0) OVER (PARTITION BY company_id) AS first_paying
    FROM month_end_levels
),
steps AS (
    SELECT *, level - level_before AS step,
           CASE WHEN month_end = first_paying THEN 'new'
                WHEN level_before <= 0 AND level > 0 THEN 'reactivation'
                WHEN level_before > 0 AND level <= 0 THEN 'churned'
                WHEN step > 0 THEN 'expansion' ELSE 'contraction' END AS kind
    FROM levels
)
SELECT month_end, ifnull(sum(level_before), 0) AS opening_mrr,
       sum(if(kind = 'new', step, 0)) AS new_mrr, sum(if(kind = 'reactivation', step, 0)) AS reactivation_mrr,
       sum(if(kind = 'expansion', step, 0)) AS expansion_mrr, sum(if(kind = 'contraction', step, 0)) AS contraction_mrr,
       sum(if(kind = 'churned', step, 0)) AS churned_mrr, ifnull(sum(level), 0) AS closing_mrr
FROM (SELECT last_day(DATE '2023-07-01' + to_months(n)) AS month_end FROM range(36) months (n))
LEFT JOIN steps USING (month_end)
GROUP BY month_end
