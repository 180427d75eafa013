-- Usable visit records (lot, process and start present) with double posts reduced to the lowest row_id.
SELECT min(row_id) AS row_id, department, lot_no, process_code, emp_code, product_type, machine_name,
       line_name, lot_type_code, status_code, waiting_days, actual_days, start_ts, recency_key,
       order_key3, order_key4
FROM lot_history
WHERE coalesce(lot_no, '') <> '' AND coalesce(process_code, '') <> '' AND start_ts IS NOT NULL
GROUP BY ALL
