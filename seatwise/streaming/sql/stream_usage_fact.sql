-- amounts: credit_amount
SELECT * EXCLUDE (event_instance_number, is_probable_duplicate) FROM stg_usage_events WHERE event_instance_number = 1
