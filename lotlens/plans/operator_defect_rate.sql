-- Per department and operator of each step's overview visit: recent runs, input, defects, ratio.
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
), ranked AS (
    SELECT department, lot_no, process_code, emp_code, row_number() OVER (
        PARTITION BY department, lot_no, process_code ORDER BY recency_key DESC NULLS FIRST, row_id DESC) AS rn
    FROM lot_history
), ops AS (
    SELECT department, lot_no, process_code, emp_code FROM ranked WHERE rn = 1 AND emp_code IS NOT NULL
), j AS (
    SELECT runs.*, ops.emp_code FROM runs
    JOIN ops ON ops.department = runs.department AND ops.lot_no = runs.lot_no AND ops.process_code = runs.process_code
)
SELECT department, emp_code, count(*) AS runs, CAST(sum(input_qty) AS BIGINT) AS input_qty,
       CAST(sum(total_def_qty) AS BIGINT) AS def_qty,
       CASE WHEN sum(input_qty) <> 0 THEN CAST(sum(total_def_qty) AS DOUBLE) / sum(input_qty) END AS def_ratio
FROM j GROUP BY ALL
