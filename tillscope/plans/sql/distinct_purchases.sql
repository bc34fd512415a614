-- Each purchase record once.
SELECT DISTINCT purchase_id, id, event_time, purchase_history, payment_method, purchase_status FROM purchase_records
