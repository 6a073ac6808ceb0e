-- amounts: opening_mrr, closing_mrr
WITH daily AS (
    SELECT DISTINCT ON (company_id, effective_date) company_id, effective_date, event_type, new_mrr
    FROM level_changes
    WHERE company_id IS NOT NULL AND effective_date <= DATE '2026-06-30'
    ORDER BY standing DESC
),
spells AS (
    SELECT paying.company_id, stop.effective_date AS end_date, stop.event_type AS end_type,
           min(paying.effective_date) AS start_date,
           arg_min(paying.new_mrr, paying.effective_date) AS opening_mrr,
           arg_max(paying.new_mrr, paying.effective_date) AS closing_mrr
    FROM (FROM daily WHERE new_mrr > 0) paying
    ASOF LEFT JOIN (FROM daily WHERE (new_mrr > 0) IS NOT TRUE) stop
                ON stop.company_id = paying.company_id AND stop.effective_date > paying.effective_date
    GROUP BY ALL
)
SELECT company_id, row_number() OVER in_order AS spell_number, start_date, end_date, end_type,
       ifnull(end_date, DATE '2026-06-30') - start_date AS spell_days, opening_mrr, closing_mrr,
       start_date - lag(end_date) OVER in_order AS days_away
FROM spells
WINDOW in_order AS (PARTITION BY company_id ORDER BY start_date)
