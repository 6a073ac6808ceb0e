-- amounts: credits
WITH observed AS (
    SELECT *, churn_date - (7 * weeks_before)::INT AS last_day
    FROM (SELECT *, unnest(range(26)) AS weeks_before FROM int_churns JOIN int_conversions USING (company_id))
    WHERE churn_date <= DATE '2026-06-30' AND last_day - 6 >= first_paid_date
)
SELECT churn_type, weeks_before, count(DISTINCT observed.company_id) AS companies,
       count(DISTINCT used.company_id) AS active_companies, count(usage_id) AS events,
       ifnull(sum(credit_amount), 0) AS credits, active_companies / companies AS active_share
FROM observed
LEFT JOIN fct_usage_events used ON used.company_id = observed.company_id
    AND usage_date BETWEEN last_day - 6 AND last_day
GROUP BY churn_type, weeks_before
