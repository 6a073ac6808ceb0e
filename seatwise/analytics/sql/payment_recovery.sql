-- amounts: invoice_gbp
WITH dunning AS (
    SELECT *, row_number() OVER in_order AS position, lag(event_type) OVER in_order AS type_before
    FROM (SELECT DISTINCT * FROM stg_subscription_events)
    WHERE event_type IN ('payment_failed', 'payment_recovered', 'delinquent_churn')
      AND company_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY company_id ORDER BY created_at, subscription_event_id)
)
SELECT start.subscription_event_id AS first_failure_id, start.company_id, start.created_at AS failed_at,
       ifnull(ending.position, (SELECT count(*) + 1 FROM dunning WHERE company_id = start.company_id)) - start.position
           AS attempts,
       start.invoice_amount_gbp AS invoice_gbp,
       CASE ending.event_type WHEN 'payment_recovered' THEN 'recovered' WHEN 'delinquent_churn' THEN 'churned'
            ELSE 'open' END AS outcome,
       ending.created_at AS resolved_at, ending.created_at::DATE - start.created_at::DATE AS days_to_resolve
FROM (FROM dunning WHERE event_type = 'payment_failed' AND type_before IS DISTINCT FROM 'payment_failed') start
ASOF LEFT JOIN (FROM dunning WHERE event_type <> 'payment_failed') ending
            ON ending.company_id = start.company_id AND ending.position > start.position
