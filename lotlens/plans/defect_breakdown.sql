-- Per run since 2025-09-01 12:00 (NULL keys dropped): one {mode: qty} per defect row in row_id
-- order, qty taken from the mode's first row in the run; NULL when the run has no defect.
WITH n AS (
    SELECT *, replace(def_mode, 'N/A', 'No Defective') AS mode, coalesce(machine_no, 'No M/C') AS machine
    FROM defect_log
    WHERE process_start_ts >= TIMESTAMP '2025-09-01 12:00:00'
      AND group_customer IS NOT NULL AND model IS NOT NULL AND input_qty IS NOT NULL AND output_qty IS NOT NULL
), q AS (
    SELECT *, first(def_qty ORDER BY row_id) OVER (
        PARTITION BY department, lot_no, process_code, group_customer, model, machine, input_qty, output_qty, mode) AS first_qty
    FROM n
), g AS (
    SELECT department, lot_no, process_code, group_customer, model, machine AS machine_no, input_qty, output_qty,
           list(CASE WHEN mode IS NOT NULL THEN MAP {coalesce(mode, ''): first_qty} END ORDER BY row_id) FILTER (WHERE mode IS NOT NULL AND mode <> 'No Defective') AS modes
    FROM q GROUP BY ALL
)
SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty,
       CASE WHEN len(modes) > 0 THEN modes END AS def_mode
FROM g
