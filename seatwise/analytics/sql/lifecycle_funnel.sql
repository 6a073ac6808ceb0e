-- amounts: current_mrr
SELECT date_trunc('month', trial_start_date)::DATE AS trial_month, count(*) AS trials,
       count(*) FILTER (trial.trial_usage_events > 0) AS used, count(*) FILTER (is_activated) AS activated,
       count(*) FILTER (trial.ever_converted) AS converted,
       count(*) FILTER (trial.ever_converted AND company_id IN (SELECT company_id FROM live_accounts)) AS still_live,
       count(*) FILTER (trial.ever_converted AND previous_upgrades > 0) AS upgraded,
       median(days_to_convert) AS median_days_to_convert, ifnull(sum(current_mrr), 0) AS current_mrr
FROM rpt_trial_activation trial JOIN dim_customers USING (company_id) JOIN upgrade_history USING (company_id)
GROUP BY trial_month
