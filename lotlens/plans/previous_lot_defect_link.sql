-- Per visit from 2025-09-01 on: defect totals of its own lot and of the lot just before it at the process.
WITH n AS (
    SELECT *, replace(def_mode, 'N/A', 'No Defective') AS mode, coalesce(machine_no, 'No M/C') AS machine
    FROM defect_log
    WHERE process_start_ts >= TIMESTAMP '2025-09-01 12:00:00'
), rows AS (
    SELECT row_id, department, lot_no, process_code, group_customer, model, machine AS machine_no,
           input_qty, output_qty, def_qty, mode AS def_mode,
           (mode IS NOT NULL AND mode <> 'No Defective') AS is_defect
    FROM n
    WHERE department IS NOT NULL AND lot_no IS NOT NULL AND process_code IS NOT NULL
      AND group_customer IS NOT NULL AND model IS NOT NULL AND input_qty IS NOT NULL AND output_qty IS NOT NULL
), runs AS (
    SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty,
           CAST(coalesce(sum(def_qty) FILTER (WHERE is_defect), 0) AS BIGINT) AS total_def_qty
    FROM rows GROUP BY ALL
), totals AS (
    SELECT department, process_code, lot_no, CAST(sum(total_def_qty) AS BIGINT) AS q FROM runs GROUP BY ALL
), prev AS (
    SELECT row_id, department, process_code, lot_no AS current_lotno,
           lag(lot_no) OVER (
               PARTITION BY department, process_code
               ORDER BY start_ts, recency_key NULLS LAST, order_key3 NULLS LAST, order_key4 NULLS LAST, row_id
           ) AS previous_lotno
    FROM lot_history WHERE start_ts >= TIMESTAMP '2025-09-01 00:00:00'
)
SELECT p.row_id, p.department, p.process_code, p.current_lotno, p.previous_lotno, o.q AS own_def_qty, b.q AS previous_def_qty
FROM prev p
LEFT JOIN totals o ON o.department = p.department AND o.process_code = p.process_code AND o.lot_no = p.current_lotno
LEFT JOIN totals b ON b.department = p.department AND b.process_code = p.process_code AND b.lot_no = p.previous_lotno
