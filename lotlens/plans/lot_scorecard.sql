-- One row per lot: steps, overview hours, bottleneck, flagged operator visits, line downtime,
-- mixed-batch parts and recent defects, all at as_of 2025-12-10 12:00.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY department, lot_no, process_code
        ORDER BY recency_key DESC NULLS FIRST, row_id DESC) AS rn
    FROM lot_history
), latest AS (
    SELECT department, lot_no, process_code,
           CAST(round(waiting_days * 24, 2) AS DECIMAL(20, 2)) AS wait_hr,
           CAST(round(actual_days * 24, 2) AS DECIMAL(20, 2)) AS act_hr
    FROM ranked WHERE rn = 1
), route AS (
    SELECT department, lot_no, count(*) AS steps, CAST(sum(act_hr) AS DECIMAL(30, 2)) AS total_actual_hr
    FROM latest GROUP BY ALL
), bottleneck AS (
    SELECT department, lot_no, process_code AS bottleneck_process FROM (
        SELECT *, row_number() OVER (PARTITION BY department, lot_no ORDER BY wait_hr DESC, process_code) AS pick
        FROM latest WHERE wait_hr > 0) WHERE pick = 1
), v AS (
    SELECT row_id, department, lot_no, process_code, emp_code, start_ts FROM lot_history
    WHERE emp_code IS NOT NULL AND start_ts >= TIMESTAMP '2025-09-01 00:00:00'
), exp AS (
    SELECT a.row_id, a.department, a.lot_no, a.start_ts, count(b.row_id) AS prior_runs, max(b.start_ts) AS last_ts
    FROM v a LEFT JOIN v b
      ON b.department = a.department AND b.process_code = a.process_code AND b.emp_code = a.emp_code
     AND b.start_ts < a.start_ts
    GROUP BY ALL
), flagged AS (
    SELECT department, lot_no, count(*) AS n FROM (
        SELECT *, date_diff('microsecond', last_ts, start_ts) AS m FROM exp)
    WHERE prior_runs = 0
       OR CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 > 168
    GROUP BY ALL
), b AS (
    SELECT lineinfo_id,
           CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
      AND requested_ts >= TIMESTAMP '2025-11-10 12:00:00'
), stats AS (
    SELECT lineinfo_id, CAST(sum(sign(s) * ((abs(s) + 30) // 60)) AS BIGINT) AS bm FROM b GROUP BY lineinfo_id
), lot_lines AS (
    SELECT DISTINCT h.department, h.lot_no, m.lineinfo_id
    FROM lot_history h
    JOIN machine_master m ON m.department = h.department AND m.machine_name = h.machine_name AND m.process_code = h.process_code
), downtime AS (
    SELECT l.department, l.lot_no, CAST(sum(s.bm) AS BIGINT) AS downtime_min
    FROM lot_lines l JOIN stats s ON s.lineinfo_id = l.lineinfo_id GROUP BY ALL
), mixed AS (
    SELECT department, lot_no, count(*) AS n FROM (
        SELECT department, lot_no, process_code, material_part,
               list_distinct(flatten(list(list_filter([material_lot_1, material_lot_2, material_lot_3, material_lot_4],
                                                     lambda x: x IS NOT NULL)))) AS batches
        FROM material_usage
        WHERE item_kind = 'Material' AND material_part IS NOT NULL AND material_part <> ''
        GROUP BY ALL)
    WHERE len(batches) > 1 GROUP BY ALL
), n AS (
    SELECT *, replace(def_mode, 'N/A', 'No Defective') AS mode, coalesce(machine_no, 'No M/C') AS machine
    FROM defect_log
    WHERE process_start_ts >= TIMESTAMP '2025-09-01 12:00:00'
      AND group_customer IS NOT NULL AND model IS NOT NULL AND input_qty IS NOT NULL AND output_qty IS NOT NULL
), runs AS (
    SELECT department, lot_no, process_code, group_customer, model, machine, input_qty, output_qty,
           coalesce(sum(def_qty) FILTER (WHERE mode IS NOT NULL AND mode <> 'No Defective'), 0) AS q
    FROM n GROUP BY ALL
), defect_total AS (
    SELECT department, lot_no, CAST(sum(q) AS BIGINT) AS defect_total FROM runs GROUP BY ALL
), top_mode AS (
    SELECT department, lot_no, mode AS top_mode FROM (
        SELECT department, lot_no, mode,
               row_number() OVER (PARTITION BY department, lot_no ORDER BY sum(def_qty) DESC, mode) AS r
        FROM n WHERE mode IS NOT NULL AND mode <> 'No Defective'
        GROUP BY department, lot_no, mode) WHERE r = 1
)
SELECT r.department, r.lot_no, r.steps, r.total_actual_hr, bn.bottleneck_process,
       coalesce(f.n, 0) AS flagged_operator_visits, d.downtime_min, coalesce(x.n, 0) AS mixed_batch_parts,
       dt.defect_total, tm.top_mode
FROM route r
LEFT JOIN bottleneck bn USING (department, lot_no)
LEFT JOIN flagged f USING (department, lot_no)
LEFT JOIN downtime d USING (department, lot_no)
LEFT JOIN mixed x USING (department, lot_no)
LEFT JOIN defect_total dt USING (department, lot_no)
LEFT JOIN top_mode tm USING (department, lot_no)
