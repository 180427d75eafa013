-- Per supplier batch used by recent runs: runs, input, defects and ratio.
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
), uses AS (
    SELECT DISTINCT department, lot_no, process_code, batch
    FROM material_usage,
         unnest([material_lot_1, material_lot_2, material_lot_3, material_lot_4]) AS u(batch)
    WHERE item_kind = 'Material' AND material_part IS NOT NULL AND material_part <> '' AND batch IS NOT NULL
), j AS (
    SELECT runs.*, uses.batch FROM runs
    JOIN uses ON uses.department = runs.department AND uses.lot_no = runs.lot_no AND uses.process_code = runs.process_code
)
SELECT batch, count(*) AS runs, CAST(sum(input_qty) AS BIGINT) AS input_qty,
       CAST(sum(total_def_qty) AS BIGINT) AS def_qty,
       CASE WHEN sum(input_qty) <> 0 THEN CAST(sum(total_def_qty) AS DOUBLE) / sum(input_qty) END AS def_ratio
FROM j GROUP BY batch
