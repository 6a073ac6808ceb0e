-- The change that decides each company's level at each month-end from June 2023 to June 2026.
SELECT DISTINCT ON (month_end, company_id) month_end, change.*
FROM (SELECT (DATE '2023-07-01' + to_months(n))::DATE - 1 AS month_end FROM range(37) months (n))
JOIN level_changes change ON effective_date <= month_end
ORDER BY standing DESC
