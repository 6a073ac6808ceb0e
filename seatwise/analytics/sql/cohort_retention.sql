-- amounts: cohort_mrr, mrr
WITH entries AS (
    SELECT DISTINCT ON (company_id) company_id, month_end AS cohort_month_end, mrr AS entry_mrr
    FROM mrr_state_at_month_end WHERE mrr > 0 ORDER BY month_end
)
SELECT *, active_companies / cohort_companies AS customer_retention,
       mrr::DOUBLE / cohort_mrr::DOUBLE AS revenue_retention
FROM (
    SELECT cohort_month_end, month_end, date_diff('month', cohort_month_end, month_end) AS months_since,
           count(*) AS cohort_companies, sum(entry_mrr) AS cohort_mrr,
           count(*) FILTER (mrr > 0) AS active_companies, sum(if(mrr > 0, mrr, 0)) AS mrr
    FROM entries JOIN mrr_state_at_month_end USING (company_id)
    WHERE month_end >= cohort_month_end
    GROUP BY cohort_month_end, month_end
)
