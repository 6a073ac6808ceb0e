WITH events AS (
    SELECT DISTINCT subscription_event_id, company_id, event_type, created_at,
           event_type IN ('voluntary_churn', 'delinquent_churn') AS is_churn,
           event_type IN ('renewal', 'upgrade', 'downgrade') AS is_billing
    FROM stg_subscription_events
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL
),
with_past AS (
    SELECT this.*,
           count(*) FILTER (past.event_type = 'trial_start') AS trials,
           count(*) FILTER (past.event_type = 'converted') AS conversions,
           (arg_max(past.is_churn, (past.created_at, past.subscription_event_id))
               FILTER (past.is_churn OR past.event_type IN ('converted', 'reactivation'))) IS TRUE AS is_gone
    FROM events this
    LEFT JOIN events past
           ON past.company_id = this.company_id
          AND (past.created_at, past.subscription_event_id) < (this.created_at, this.subscription_event_id)
    GROUP BY ALL
)
SELECT subscription_event_id, rule_name, company_id, event_type, created_at
FROM with_past, LATERAL (VALUES
    ('repeated_trial', event_type = 'trial_start' AND trials > 0),
    ('repeated_conversion', event_type = 'converted' AND conversions > 0),
    ('conversion_without_trial', event_type = 'converted' AND trials = 0),
    ('before_conversion', (is_billing OR is_churn) AND conversions = 0),
    ('billed_after_churn', is_billing AND is_gone),
    ('reactivation_without_churn', event_type = 'reactivation' AND NOT is_gone)
) rules (rule_name, is_broken)
WHERE is_broken
