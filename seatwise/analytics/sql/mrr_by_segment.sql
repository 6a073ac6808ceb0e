-- amounts: mrr
SELECT month_end, dimension, segment, ifnull(sum(state.mrr), 0) AS mrr,
       count(*) FILTER (state.mrr > 0) AS active_customers,
       sum(state.mrr)::DOUBLE / nullif(active_customers, 0) AS arpa
FROM mrr_state_at_month_end state LEFT JOIN stg_customers USING (company_id),
LATERAL (VALUES ('industry', industry), ('region', region), ('organisation_size_band', organisation_size_band),
                ('sales_channel', sales_channel)) traits (dimension, segment)
GROUP BY month_end, dimension, segment
