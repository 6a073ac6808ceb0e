SELECT unnest(string_split(dropped_ids, ','))::BIGINT AS usage_id, kept_usage_id, company_id, usage_at
FROM duplicate_usage_audit
WHERE dropped_ids <> ''
