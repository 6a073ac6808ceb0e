SELECT *, product((at_risk - churned) / at_risk) OVER so_far AS survival
FROM (
    SELECT first_paid_plan, month_number, count(*) AS at_risk,
           count(*) FILTER (month_number = duration AND churn_date IS NOT NULL) AS churned,
           count(*) FILTER (month_number = duration AND churn_date IS NULL) AS censored
    FROM (
        SELECT first_paid_plan, churn_date, months.months_subscribed AS duration,
               unnest(generate_series(1, months.months_subscribed)) AS month_number
        FROM dim_customers JOIN months_subscribed months USING (company_id)
        WHERE first_paid_date <= DATE '2026-06-30'
    )
    GROUP BY first_paid_plan, month_number
)
WINDOW so_far AS (PARTITION BY first_paid_plan ORDER BY month_number)
