-- Per run since 2025-09-01 12:00 (runs with a NULL key dropped): own-quantity defect total,
-- defect ratio and yield against input.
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
)
SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty,
       total_def_qty,
       CASE WHEN input_qty <> 0 THEN CAST(total_def_qty AS DOUBLE) / input_qty END AS def_ratio,
       CASE WHEN input_qty <> 0 THEN CAST(output_qty AS DOUBLE) / input_qty END AS yield_ratio
FROM runs
