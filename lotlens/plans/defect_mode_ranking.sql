-- Per lot: recent defect modes ranked by total quantity (ties by mode text) with their share.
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
), per_mode AS (
    SELECT department, lot_no, def_mode, CAST(sum(def_qty) AS BIGINT) AS total_qty
    FROM rows WHERE is_defect GROUP BY ALL
)
SELECT department, lot_no, def_mode, total_qty,
       CAST(row_number() OVER (PARTITION BY department, lot_no ORDER BY total_qty DESC, def_mode) AS INTEGER) AS mode_rank,
       CASE WHEN sum(total_qty) OVER (PARTITION BY department, lot_no) <> 0
            THEN CAST(total_qty AS DOUBLE) / sum(total_qty) OVER (PARTITION BY department, lot_no) END AS share
FROM per_mode
