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
