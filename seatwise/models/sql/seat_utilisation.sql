SELECT company_id, seat_utilisation_30d, peak_user_utilisation_180d FROM rpt_customer_health
