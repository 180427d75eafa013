-- Visits that started on one of their machine's lines while a breakdown repair was under way.
WITH lines AS (
    SELECT DISTINCT department, machine_name, process_code, lineinfo_id FROM machine_master
), b AS (
    SELECT row_id, lineinfo_id, requested_ts, recovered_ts FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
)
SELECT h.row_id AS visit_row_id, b.row_id AS breakdown_row_id, h.department, h.lot_no, h.process_code,
       l.lineinfo_id, h.start_ts, b.requested_ts, b.recovered_ts
FROM lot_history h
JOIN lines l ON l.department = h.department AND l.machine_name = h.machine_name AND l.process_code = h.process_code
JOIN b ON b.lineinfo_id = l.lineinfo_id AND b.requested_ts <= h.start_ts AND h.start_ts <= b.recovered_ts
