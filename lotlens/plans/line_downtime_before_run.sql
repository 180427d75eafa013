-- Per run and line of its machine: breakdowns requested in the 30 days before the run and over by its start.
WITH rows AS (
    SELECT department, lot_no, process_code, group_customer, model, coalesce(machine_no, 'No M/C') AS machine_no,
           input_qty, output_qty, def_qty, process_start_ts, replace(def_mode, 'N/A', 'No Defective') AS def_mode,
           coalesce(def_mode, 'N/A') <> 'N/A' AND replace(def_mode, 'N/A', 'No Defective') <> 'No Defective' AS is_defect
    FROM defect_log
    WHERE department IS NOT NULL AND lot_no IS NOT NULL AND process_code IS NOT NULL
      AND group_customer IS NOT NULL AND model IS NOT NULL AND input_qty IS NOT NULL AND output_qty IS NOT NULL
), runs AS (
    SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty,
           min(process_start_ts) AS run_ts, coalesce(sum(def_qty) FILTER (WHERE is_defect), 0) AS def_qty
    FROM rows GROUP BY ALL
), lines AS (
    SELECT DISTINCT department, machine_name, process_code, lineinfo_id FROM machine_master
), b AS (
    SELECT lineinfo_id, requested_ts, recovered_ts,
           CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
)
SELECT r.department, r.lot_no, r.process_code, r.group_customer, r.model, r.machine_no, r.input_qty, r.output_qty,
       r.run_ts, lines.lineinfo_id, CAST(sum(sign(s) * ((abs(s) + 30) // 60)) AS BIGINT) AS bm_time_sum_min,
       nullif(count(s), 0) AS bm_count
FROM runs r
LEFT JOIN lines ON lines.department = r.department AND lines.machine_name = r.machine_no AND lines.process_code = r.process_code
LEFT JOIN b ON b.lineinfo_id = lines.lineinfo_id AND b.requested_ts >= r.run_ts - INTERVAL 30 DAY
           AND b.requested_ts < r.run_ts AND b.recovered_ts < r.run_ts
GROUP BY ALL
