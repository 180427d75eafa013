-- Lot that ran just before each visit at the same process, over visits from 2025-09-01 on.
SELECT row_id, department, process_code, lot_no AS current_lotno,
       lag(lot_no) OVER (
           PARTITION BY department, process_code
           ORDER BY start_ts, recency_key NULLS LAST, order_key3 NULLS LAST, order_key4 NULLS LAST, row_id
       ) AS previous_lotno
FROM lot_history
WHERE start_ts >= TIMESTAMP '2025-09-01 00:00:00'
