-- amounts: mrr
SELECT active_customers, mrr, arpa, funnel.*,
       (SELECT count(*) FROM rpt_churn_signals WHERE is_voluntary_churn) AS voluntary_churners
FROM (
    SELECT count(*) AS trials,
           count(*) FILTER (ever_converted) AS converted_trials, avg(ever_converted::INT) AS conversion_rate,
           count(*) FILTER (is_activated) AS activated_trials, avg(is_activated::INT) AS activation_rate
    FROM rpt_trial_activation
) funnel
LEFT JOIN fct_mrr_monthly ON month_end = DATE '2026-06-30'
