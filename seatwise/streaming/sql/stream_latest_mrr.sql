-- amounts: current_mrr
SELECT * FROM last_bills
