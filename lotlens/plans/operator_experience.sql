-- Per visit from 2025-09-01 on with an operator: earlier runs of the process by the same operator
-- in that period, hours since the last one, and a flag for a first run or a gap over 168 hours.
WITH v AS (
    SELECT row_id, department, lot_no, process_code, emp_code, start_ts
    FROM lot_history
    WHERE emp_code IS NOT NULL AND start_ts >= TIMESTAMP '2025-09-01 00:00:00'
), c AS (
    SELECT a.row_id, a.department, a.lot_no, a.process_code, a.emp_code, a.start_ts,
           count(b.row_id) AS prior_runs, max(b.start_ts) AS last_ts
    FROM v a LEFT JOIN v b
      ON b.department = a.department AND b.process_code = a.process_code AND b.emp_code = a.emp_code
     AND b.start_ts < a.start_ts
    GROUP BY ALL
), h AS (
    SELECT *, date_diff('microsecond', last_ts, start_ts) AS m FROM c
), r AS (
    SELECT *, CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS hours_since_last
    FROM h
)
SELECT row_id, department, lot_no, process_code, emp_code, prior_runs, hours_since_last,
       (prior_runs = 0 OR hours_since_last > 168) AS flagged
FROM r
