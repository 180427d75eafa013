-- Visits during which a breakdown was requested on a line of their machine.
WITH visits AS (
    SELECT *, start_ts + to_microseconds(CAST(actual_days * 86400000000 AS BIGINT)) AS end_ts FROM lot_history WHERE actual_days > 0
), lines AS (
    SELECT DISTINCT department, machine_name, process_code, lineinfo_id FROM machine_master
), breakdowns AS (
    SELECT row_id, lineinfo_id, requested_ts, date_diff('second', date_trunc('second', requested_ts), date_trunc('second', recovered_ts)) AS s
    FROM maintenance_log WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
)
SELECT v.row_id AS visit_row_id, b.row_id AS breakdown_row_id, department, lot_no, process_code, machine_name, lineinfo_id, start_ts, requested_ts,
       date_diff('microsecond', start_ts, requested_ts) / 60000000.0 AS into_visit_min, CAST(sign(s) * ((abs(s) + 30) // 60) AS BIGINT) AS minutes
FROM visits v JOIN lines USING (department, machine_name, process_code) JOIN breakdowns b USING (lineinfo_id)
WHERE requested_ts > start_ts AND requested_ts < end_ts
