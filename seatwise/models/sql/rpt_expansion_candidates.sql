-- amounts: current_mrr, credits_30d
SELECT *,
       (current_seat_count::HUGEINT * 10 >= plan_seat_cap * 9 AND events_30d >= 5 AND active_days_30d >= 3
        AND previous_upgrades = 0) IS TRUE AS flag_expansion_ready
FROM (
    SELECT company_id, company_name, industry, sales_channel, current_plan_name, current_billing_period,
           current_seat_count, plan_seat_cap::BIGINT AS plan_seat_cap, current_mrr,
           round(current_seat_count / plan_seat_cap * 1000) / 1000 AS plan_capacity_utilisation,
           ifnull(COLUMNS('_30d$'), 0),
           if(current_seat_count <> 0, round(ifnull(max_concurrent_users_30d, 0) / current_seat_count::HUGEINT * 1000) / 1000,
              NULL) AS seat_utilisation_30d,
           previous_upgrades
    FROM live_accounts
    NATURAL JOIN upgrade_history
    NATURAL LEFT JOIN usage_30d
    NATURAL LEFT JOIN (VALUES ('Small', 100), ('Medium', 500), ('Large', 1000)) caps (current_plan_name, plan_seat_cap)
    WHERE ever_converted
)
