-- amounts: mrr, mrr_change
WITH levels AS (
    SELECT DISTINCT ON (batch_number, month_end, company_id) batch_number::BIGINT AS batch_number, month_end, new_mrr
    FROM (VALUES (1, DATE '2026-05-01'), (2, DATE '2026-06-01'), (3, DATE '2026-07-01'), (4, DATE 'infinity'))
        batches (batch_number, cutoff)
    JOIN level_changes ON created_at IS NULL OR created_at < cutoff
    JOIN (SELECT last_day(DATE '2023-07-01' + to_months(n)) AS month_end FROM range(36) months (n))
        ON effective_date <= month_end
    ORDER BY standing DESC
),
months AS (
    SELECT batch_number, month_end, sum(new_mrr) AS mrr, count(*) FILTER (new_mrr > 0) AS active_customers
    FROM levels GROUP BY batch_number, month_end
)
SELECT later.*,
       if(later.batch_number > 1, ifnull(later.mrr, 0) - ifnull(earlier.mrr, 0), NULL) AS mrr_change,
       if(later.batch_number > 1, later.active_customers - ifnull(earlier.active_customers, 0),
          NULL) AS customers_change
FROM months later
LEFT JOIN months earlier ON earlier.month_end = later.month_end AND earlier.batch_number = later.batch_number - 1
