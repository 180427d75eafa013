-- Per visit with an operator: exact processing hours of that operator's visits started in the
-- 12 hours up to and including its start; overloaded above 8 hours.
SELECT a.row_id, a.department, a.emp_code, a.start_ts,
       CAST(sum(b.actual_days * 24) AS DECIMAL(38, 6)) AS workload_hr,
       sum(b.actual_days * 24) > 8 AS overloaded
FROM lot_history a
JOIN lot_history b
  ON b.department = a.department AND b.emp_code = a.emp_code
 AND b.start_ts BETWEEN a.start_ts - INTERVAL 12 HOUR AND a.start_ts
WHERE a.emp_code IS NOT NULL
GROUP BY a.row_id, a.department, a.emp_code, a.start_ts
