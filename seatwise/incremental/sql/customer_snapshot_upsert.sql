SELECT * EXCLUDE (is_deleted, update_id)
FROM (SELECT DISTINCT ON (company_id) * FROM customer_versions ORDER BY updated_at DESC NULLS LAST,
      update_id DESC NULLS LAST)
WHERE NOT is_deleted
