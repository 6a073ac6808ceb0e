-- amounts: credit_amount
SELECT usage_id, company_id, usage_at, usage_at::DATE AS usage_date,
       make_date(year(usage_at), month(usage_at), 1)::TIMESTAMP AS usage_month,
       * EXCLUDE (usage_id, company_id, usage_at, created_at, event_instance_number, is_probable_duplicate),
       if(EXISTS (FROM int_conversions WHERE company_id = used.company_id), false,
          usage_at > (SELECT trial_end_date + 1 FROM int_trial_periods WHERE company_id = used.company_id)
       ) AS is_post_trial_unconverted_usage
FROM stg_usage_events used
WHERE event_instance_number = 1
