-- Per process, defect mode and operator, machine or supplier batch: the defect ratio of the runs
-- since 2025-09-01 12:00 that share it, against the process's other runs.
WITH rows AS (
    SELECT department, lot_no, process_code, group_customer, model, coalesce(machine_no, 'No M/C') AS machine_no,
           input_qty, output_qty, def_qty, process_start_ts, replace(def_mode, 'N/A', 'No Defective') AS def_mode,
           coalesce(def_mode, 'N/A') <> 'N/A' AND replace(def_mode, 'N/A', 'No Defective') <> 'No Defective' AS is_defect
    FROM defect_log
    WHERE process_start_ts >= TIMESTAMP '2025-09-01 12:00:00'
      AND department IS NOT NULL AND lot_no IS NOT NULL AND process_code IS NOT NULL
      AND group_customer IS NOT NULL AND model IS NOT NULL AND input_qty IS NOT NULL AND output_qty IS NOT NULL
), runs AS (
    SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty,
           min(process_start_ts) AS run_ts, coalesce(sum(def_qty) FILTER (WHERE is_defect), 0) AS def_qty
    FROM rows GROUP BY ALL
), ranked AS (
    SELECT department, lot_no, process_code, emp_code, row_number() OVER (
        PARTITION BY department, lot_no, process_code ORDER BY recency_key DESC NULLS FIRST, row_id DESC) AS rn
    FROM lot_history
), batches AS (
    SELECT DISTINCT department, lot_no, process_code, batch
    FROM material_usage, unnest([material_lot_1, material_lot_2, material_lot_3, material_lot_4]) AS u(batch)
    WHERE item_kind = 'Material' AND material_part <> '' AND batch IS NOT NULL
), shared AS (
    SELECT runs.*, 'machine' AS factor, machine_no AS factor_value FROM runs
    UNION ALL
    SELECT r.*, 'operator', o.emp_code FROM runs r JOIN ranked o
        ON o.department = r.department AND o.lot_no = r.lot_no AND o.process_code = r.process_code
    WHERE o.rn = 1 AND o.emp_code IS NOT NULL
    UNION ALL
    SELECT r.*, 'batch', b.batch FROM runs r JOIN batches b
        ON b.department = r.department AND b.lot_no = r.lot_no AND b.process_code = r.process_code
), totals AS (
    SELECT department, process_code, factor, factor_value, count(*) AS runs, sum(input_qty) AS input_qty
    FROM shared GROUP BY ALL
), of_mode AS (
    SELECT s.department, s.process_code, d.def_mode, s.factor, s.factor_value, coalesce(sum(d.def_qty), 0) AS def_qty
    FROM shared s JOIN rows d
        ON d.department = s.department AND d.lot_no = s.lot_no AND d.process_code = s.process_code
       AND d.group_customer = s.group_customer AND d.model = s.model AND d.machine_no = s.machine_no
       AND d.input_qty = s.input_qty AND d.output_qty = s.output_qty
    WHERE d.is_defect GROUP BY ALL
), of_process AS (
    SELECT department, process_code, sum(input_qty) AS all_input FROM runs GROUP BY ALL
), mode_total AS (
    SELECT department, process_code, def_mode, coalesce(sum(def_qty), 0) AS all_def FROM rows WHERE is_defect GROUP BY ALL
), ratios AS (
    SELECT department, process_code, def_mode, factor, factor_value, runs,
           CAST(input_qty AS BIGINT) AS input_qty, CAST(def_qty AS BIGINT) AS def_qty,
           CASE WHEN input_qty <> 0 THEN CAST(def_qty AS DOUBLE) / input_qty END AS def_ratio,
           CASE WHEN all_input <> input_qty THEN CAST(all_def - def_qty AS DOUBLE) / (all_input - input_qty) END AS other_ratio
    FROM of_mode JOIN totals USING (department, process_code, factor, factor_value)
    JOIN of_process USING (department, process_code) JOIN mode_total USING (department, process_code, def_mode)
)
SELECT *, CASE WHEN other_ratio <> 0 THEN def_ratio / other_ratio END AS lift FROM ratios
