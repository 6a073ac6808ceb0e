SELECT company_id, current_seat_count, plan_seat_cap, plan_capacity_utilisation FROM rpt_expansion_candidates
