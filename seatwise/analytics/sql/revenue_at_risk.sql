-- amounts: total_mrr, past_due_mrr, silent_mrr, low_engagement_mrr, expansion_ready_mrr, at_risk_mrr
SELECT customer_success_owner, count(*) AS accounts, sum(mrr) AS total_mrr,
       sum(if(flag_past_due, mrr, 0)) AS past_due_mrr, sum(if(flag_no_recent_engagement, mrr, 0)) AS silent_mrr,
       sum(if(flag_low_sustained_engagement, mrr, 0)) AS low_engagement_mrr,
       sum(if(flag_expansion_ready, mrr, 0)) AS expansion_ready_mrr,
       count(*) FILTER (is_at_risk) AS at_risk_accounts, sum(if(is_at_risk, mrr, 0)) AS at_risk_mrr,
       at_risk_mrr::DOUBLE / nullif(total_mrr, 0)::DOUBLE AS at_risk_share
FROM (
    SELECT *, ifnull(current_mrr, 0) AS mrr,
           true IN (flag_past_due, flag_no_recent_engagement, flag_low_sustained_engagement) AS is_at_risk
    FROM rpt_customer_health
)
GROUP BY customer_success_owner
