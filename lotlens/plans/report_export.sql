-- Rows of each of the seven lot reports per department, as written by the export.
SELECT 'process_route' AS report, department, count(*) AS rows
FROM (
        -- Processes each lot visited: one row per distinct (department, lot_no, process_code).
        SELECT DISTINCT department, lot_no, process_code
        FROM lot_history
) AS r
GROUP BY department
UNION ALL
SELECT 'previous_lot' AS report, department, count(*) AS rows
FROM (
        -- Lot that ran just before each visit at the same process, over visits from 2025-09-01 on.
        SELECT row_id, department, process_code, lot_no AS current_lotno,
               lag(lot_no) OVER (
                   PARTITION BY department, process_code
                   ORDER BY start_ts, recency_key NULLS LAST, order_key3 NULLS LAST, order_key4 NULLS LAST, row_id
               ) AS previous_lotno
        FROM lot_history
        WHERE start_ts >= TIMESTAMP '2025-09-01 00:00:00'
) AS r
GROUP BY department
UNION ALL
SELECT 'lot_overview' AS report, department, count(*) AS rows
FROM (
        -- Latest visit per lot step (highest recency_key, NULL highest, then highest row_id), decoded and named.
        WITH ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY department, lot_no, process_code
                ORDER BY recency_key DESC NULLS FIRST, row_id DESC) AS rn
            FROM lot_history
        )
        SELECT r.department, r.lot_no, r.process_code, p.process_name, t.lot_type, r.product_type,
               r.machine_name, r.line_name, r.emp_code,
               CASE r.status_code WHEN 0 THEN 'WIP' WHEN 1 THEN 'Completed' WHEN 8 THEN 'Lot Out'
                                  WHEN 9 THEN 'Lot Remove' ELSE '---Error---' END AS lot_status,
               CAST(round(r.waiting_days * 24, 2) AS DECIMAL(20, 2)) AS time_waiting_hr,
               CAST(round(r.actual_days * 24, 2) AS DECIMAL(20, 2)) AS time_actual_hr,
               strftime(r.start_ts, '%d-%m-%y %I:%M %p') AS start_date
        FROM ranked r
        LEFT JOIN process_master p ON p.department = r.department AND p.process_code = r.process_code
        LEFT JOIN lot_type_master t ON t.department = r.department AND t.lot_type_code = r.lot_type_code
        WHERE r.rn = 1
) AS r
GROUP BY department
UNION ALL
SELECT 'operator_handover' AS report, department, count(*) AS rows
FROM (
        -- Per lot step: the latest earlier run (before the step's last start) at the process by one of the
        -- step's operators, within visits from 2025-09-01 on, and that operator's run before it.
        WITH steps AS (
            SELECT department, lot_no, process_code, max(start_ts) AS t FROM lot_history GROUP BY ALL
        ), step_ops AS (
            SELECT DISTINCT department, lot_no, process_code, emp_code FROM lot_history WHERE emp_code IS NOT NULL
        ), runs AS (
            SELECT row_id, department, process_code, emp_code, lot_no, start_ts,
                   lag(start_ts) OVER (PARTITION BY department, process_code, emp_code ORDER BY start_ts, row_id) AS before_ts
            FROM lot_history
            WHERE emp_code IS NOT NULL AND start_ts >= TIMESTAMP '2025-09-01 00:00:00'
        ), pairs AS (
            SELECT s.department, s.lot_no, s.process_code, s.t, r.emp_code, r.lot_no AS run_lot, r.start_ts, r.row_id, r.before_ts,
                   row_number() OVER (PARTITION BY s.department, s.lot_no, s.process_code ORDER BY r.start_ts DESC, r.row_id DESC) AS pick
            FROM steps s
            JOIN step_ops o ON o.department = s.department AND o.lot_no = s.lot_no AND o.process_code = s.process_code
            JOIN runs r ON r.department = s.department AND r.process_code = s.process_code AND r.emp_code = o.emp_code
                       AND r.start_ts < s.t
        ), won AS (
            SELECT *, date_diff('microsecond', before_ts, t) AS m FROM pairs WHERE pick = 1
        )
        SELECT department, lot_no AS current_op_lotno, process_code, emp_code, run_lot AS previous_op_lotno,
               t AS current_op_date, before_ts AS previous_op_date,
               CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS previous_op_date_gap_hr
        FROM won
) AS r
GROUP BY department
UNION ALL
SELECT 'machine_downtime' AS report, department, count(*) AS rows
FROM (
        -- Every visit with its machine's line(s) and the line's breakdown figures of the last 30 days.
        WITH b AS (
            SELECT lineinfo_id,
                   CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
            FROM maintenance_log
            WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
              AND requested_ts >= TIMESTAMP '2025-11-10 12:00:00'
        ), t AS (
            SELECT lineinfo_id, CAST(sum(sign(s) * ((abs(s) + 30) // 60)) AS BIGINT) AS bm_time_sum_min,
                   count(*) AS bm_count
            FROM b GROUP BY lineinfo_id
        ), stats AS (
            SELECT lineinfo_id, bm_time_sum_min, bm_count,
                   CAST(sign(bm_time_sum_min) * ((2 * abs(bm_time_sum_min) + bm_count) // (2 * bm_count)) AS BIGINT) AS bm_avg_min
            FROM t
        )
        SELECT h.row_id, h.department, h.lot_no, h.process_code, h.machine_name, m.lineinfo_id,
               s.bm_time_sum_min, s.bm_count, s.bm_avg_min
        FROM lot_history h
        LEFT JOIN machine_master m
          ON m.department = h.department AND m.machine_name = h.machine_name AND m.process_code = h.process_code
        LEFT JOIN stats s ON s.lineinfo_id = m.lineinfo_id
) AS r
GROUP BY department
UNION ALL
SELECT 'material_trace' AS report, department, count(*) AS rows
FROM (
        -- One slot per (visit, material row) of a lot step, numbered by visit row_id then material row_id;
        -- a step without materials keeps one empty slot per visit.
        WITH v AS (
            SELECT department, lot_no, process_code, row_id AS vid FROM lot_history
        ), m AS (
            SELECT department, lot_no, process_code, row_id AS mid, material_part, material_desc,
                   material_lot_1, material_lot_2
            FROM material_usage WHERE item_kind = 'Material'
        ), j AS (
            SELECT v.department, v.lot_no, v.process_code, v.vid, m.mid, m.material_part, m.material_desc,
                   m.material_lot_1, m.material_lot_2,
                   coalesce(m.material_part, '') <> '' AS usable
            FROM v LEFT JOIN m
              ON m.department = v.department AND m.lot_no = v.lot_no AND m.process_code = v.process_code
        )
        SELECT department, lot_no, process_code,
               CAST(row_number() OVER (PARTITION BY department, lot_no, process_code ORDER BY vid, mid) AS INTEGER) AS slot,
               CASE WHEN usable THEN material_part END AS mat_part,
               CASE WHEN usable THEN material_desc END AS mat_desc,
               CASE WHEN usable THEN [material_lot_1, material_lot_2] END AS mat_lot
        FROM j
) AS r
GROUP BY department
UNION ALL
SELECT 'defect_breakdown' AS report, department, count(*) AS rows
FROM (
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
) AS r
GROUP BY department
