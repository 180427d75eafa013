-- Per maintenance line with recent runs on its machines: runs, input, defects, ratio and the
-- line's breakdown minutes and count of the last 30 days.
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
), step_lines AS (
    SELECT DISTINCT h.department, h.lot_no, h.process_code, m.lineinfo_id
    FROM lot_history h
    JOIN machine_master m ON m.department = h.department AND m.machine_name = h.machine_name AND m.process_code = h.process_code
), b AS (
    SELECT lineinfo_id,
           CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
      AND requested_ts >= TIMESTAMP '2025-11-10 12:00:00'
), stats AS (
    SELECT lineinfo_id, CAST(sum(sign(s) * ((abs(s) + 30) // 60)) AS BIGINT) AS bm_time_sum_min, count(*) AS bm_count
    FROM b GROUP BY lineinfo_id
), rate AS (
    SELECT l.lineinfo_id, count(*) AS runs, CAST(sum(r.input_qty) AS BIGINT) AS input_qty,
           CAST(sum(r.total_def_qty) AS BIGINT) AS def_qty,
           CASE WHEN sum(r.input_qty) <> 0 THEN CAST(sum(r.total_def_qty) AS DOUBLE) / sum(r.input_qty) END AS def_ratio
    FROM runs r
    JOIN step_lines l ON l.department = r.department AND l.lot_no = r.lot_no AND l.process_code = r.process_code
    GROUP BY l.lineinfo_id
)
SELECT r.lineinfo_id, r.runs, r.input_qty, r.def_qty, r.def_ratio, s.bm_time_sum_min, s.bm_count
FROM rate r LEFT JOIN stats s ON s.lineinfo_id = r.lineinfo_id
