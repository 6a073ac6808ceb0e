-- amounts: closed_credits, open_credits
SELECT company_id, wide.trial_usage_events AS closed_events, narrow.trial_usage_events AS open_events,
       closed_events - open_events AS boundary_events,
       wide.trial_credits AS closed_credits, narrow.trial_credits AS open_credits,
       wide.trial_categories_touched AS closed_categories, narrow.trial_categories_touched AS open_categories
FROM int_trial_usage wide JOIN rpt_trial_activation narrow USING (company_id)
WHERE boundary_events <> 0
