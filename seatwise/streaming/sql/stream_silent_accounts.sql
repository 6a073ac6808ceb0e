SELECT *, ifnull(returned_date, DATE '2026-06-30') - last_active_date AS silent_days
FROM (
    SELECT *, lead(last_active_date) OVER (PARTITION BY company_id ORDER BY last_active_date) AS returned_date
    FROM (SELECT DISTINCT company_id, usage_datetime::DATE AS last_active_date FROM usage_data)
    WHERE company_id IS NOT NULL AND last_active_date <= DATE '2026-06-30'
)
WHERE silent_days > 60
