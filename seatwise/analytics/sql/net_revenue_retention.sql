-- amounts: base_mrr
SELECT month_end, count(*) AS base_companies, sum(earlier) AS base_mrr,
       count(*) FILTER (present > 0) AS retained_companies,
       sum(present)::DOUBLE / base_mrr::DOUBLE AS net_retention,
       sum(least(present, earlier))::DOUBLE / base_mrr::DOUBLE AS gross_retention
FROM (
    SELECT later.month_end, base.mrr AS earlier, if(later.mrr > 0, later.mrr, 0) AS present
    FROM mrr_state_at_month_end base
    JOIN mrr_state_at_month_end later
      ON later.company_id = base.company_id AND date_diff('month', base.month_end, later.month_end) = 12
    WHERE base.mrr > 0
)
GROUP BY month_end
