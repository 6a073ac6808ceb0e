-- amounts: mrr_static, mrr_dated, fx_difference
SELECT month_end, ifnull(sum(new_mrr), 0) AS mrr_static, ifnull(sum(dated), 0) AS mrr_dated,
       mrr_dated - mrr_static AS fx_difference, count(*) FILTER (dated <> new_mrr) AS companies_affected
FROM (
    SELECT month_end, new_mrr, if(is_churn, 0, mrr_gbp) AS dated
    FROM month_end_levels JOIN dated_fx_events USING (subscription_event_id)
    WHERE month_end >= DATE '2023-07-31'
)
GROUP BY month_end
