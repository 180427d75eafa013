-- Per department, customer group and model: recent runs, input, defects, ratio and top mode.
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
), top AS (
    SELECT department, group_customer, model, def_mode,
           row_number() OVER (PARTITION BY department, group_customer, model ORDER BY sum(def_qty) DESC, def_mode) AS r
    FROM rows WHERE is_defect GROUP BY department, group_customer, model, def_mode
), rate AS (
    SELECT department, group_customer, model, count(*) AS runs, CAST(sum(input_qty) AS BIGINT) AS input_qty,
           CAST(sum(total_def_qty) AS BIGINT) AS def_qty,
           CASE WHEN sum(input_qty) <> 0 THEN CAST(sum(total_def_qty) AS DOUBLE) / sum(input_qty) END AS def_ratio
    FROM runs GROUP BY ALL
)
SELECT r.department, r.group_customer, r.model, r.runs, r.input_qty, r.def_qty, r.def_ratio, t.def_mode AS top_mode
FROM rate r LEFT JOIN top t
  ON t.department = r.department AND t.group_customer = r.group_customer AND t.model = r.model AND t.r = 1
