-- Every event that sets a level of MRR, with all its columns, the level and the day it takes effect.
SELECT e.*,
       is_churn,
       ifnull(if(is_churn, sub_end_date, subscription_start_date), created_at::DATE) AS effective_date,
       if(is_churn, 0, monthly_recurring_revenue_gbp) AS new_mrr,
       -- Of the changes in force for a company, the one with the highest standing decides.
       row_number() OVER (ORDER BY effective_date, (new_mrr = 0) IS TRUE, new_mrr IS NOT NULL,
                                   created_at NULLS FIRST, subscription_event_id) AS standing
FROM stg_subscription_events e
JOIN (VALUES ('converted', false), ('reactivation', false), ('upgrade', false), ('downgrade', false),
             ('voluntary_churn', true), ('delinquent_churn', true)) kinds (event_type, is_churn) USING (event_type)
