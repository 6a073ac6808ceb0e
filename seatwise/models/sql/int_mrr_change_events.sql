-- amounts: new_mrr
SELECT company_id, effective_date, new_mrr, event_type FROM level_changes
