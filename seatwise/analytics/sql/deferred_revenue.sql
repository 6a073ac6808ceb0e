WITH invoices AS (
    SELECT DISTINCT subscription_event_id, billing_period, (100 * invoice_amount_gbp)::HUGEINT AS pence,
           coalesce(subscription_start_date, created_at::DATE) AS first_day,
           CASE WHEN sub_end_date >= first_day THEN sub_end_date - first_day + 1
                WHEN billing_period = 'annual' THEN 365 ELSE 30 END AS days
    FROM stg_subscription_events
    WHERE payment_status IN ('paid', 'pending', 'refunded') AND invoice_amount_gbp IS NOT NULL
), months AS (
    SELECT day::DATE AS month_start, last_day(day) AS month_end
    FROM generate_series(DATE '2023-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS calendar(day)
), positions AS (
    -- Whole-number division, with half the divisor added, rounds halves away from zero.
    SELECT *,
           sign(pence) * ((2 * abs(pence) * least(month_end - first_day + 1, days) + days) // (2 * days)) AS closing,
           sign(pence) * ((2 * abs(pence) * least(greatest(month_start - first_day, 0), days) + days) // (2 * days))
               AS opening
    FROM invoices JOIN months ON first_day <= month_end
)
SELECT month_end, billing_period,
       coalesce(sum(pence) FILTER (first_day >= month_start), 0) / 100 AS billed_gbp,
       sum(closing - opening) / 100 AS earned_gbp,
       sum(pence - closing) / 100 AS deferred_gbp
FROM positions
GROUP BY month_end, billing_period
