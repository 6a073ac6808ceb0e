-- amounts: mrr
SELECT *, if(active_customers > 0, round(mrr / active_customers), NULL) AS arpa
FROM (
    SELECT month_end, sum(mrr) AS mrr, count(if(mrr > 0, 1, NULL)) AS active_customers
    FROM mrr_state_at_month_end
    GROUP BY month_end
)
