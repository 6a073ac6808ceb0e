-- amounts: current_mrr
SELECT * EXCLUDE (subscription_event_id) FROM last_bills
