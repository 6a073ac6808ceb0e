-- amounts: credits
SELECT depth, if(depth >= 1, academic_period, NULL) AS academic_period,
       if(depth >= 2, usage_category, NULL) AS usage_category,
       if(depth >= 3, usage_subcategory, NULL) AS usage_subcategory,
       count(*) AS events, ifnull(sum(credit_amount), 0) AS credits, count(DISTINCT company_id) AS companies,
       max(user_count_in_event) AS peak_users
FROM (SELECT *, unnest(range(4)) AS depth FROM stg_usage_events WHERE NOT is_probable_duplicate)
GROUP BY 1, 2, 3, 4
