-- Per run since 2025-09-01 12:00, NULL keys kept as groups: one {mode: own qty} per defect row in
-- row_id order; NULL when the run has no defect.
WITH n AS (
    SELECT *, replace(def_mode, 'N/A', 'No Defective') AS mode, coalesce(machine_no, 'No M/C') AS machine
    FROM defect_log
    WHERE process_start_ts >= TIMESTAMP '2025-09-01 12:00:00'
), g AS (
    SELECT department, lot_no, process_code, group_customer, model, machine AS machine_no, input_qty, output_qty,
           list(CASE WHEN mode IS NOT NULL THEN MAP {coalesce(mode, ''): def_qty} END ORDER BY row_id) FILTER (WHERE mode IS NOT NULL AND mode <> 'No Defective') AS modes
    FROM n GROUP BY ALL
)
SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty,
       CASE WHEN len(modes) > 0 THEN modes END AS def_mode
FROM g
