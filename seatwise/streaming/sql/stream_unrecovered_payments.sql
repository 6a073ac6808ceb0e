-- amounts: invoice_gbp
SELECT DISTINCT subscription_event_id, company_id, created_at AS failed_at, created_at + INTERVAL 21 DAY AS deadline_at,
       invoice_amount_gbp AS invoice_gbp
FROM stg_subscription_events failure
WHERE event_type = 'payment_failed' AND company_id IS NOT NULL AND deadline_at < DATE '2026-07-01'
  AND NOT EXISTS (
      FROM stg_subscription_events
      WHERE event_type = 'payment_recovered' AND company_id = failure.company_id
        AND created_at BETWEEN failure.created_at AND failure.created_at + INTERVAL 21 DAY
  )
