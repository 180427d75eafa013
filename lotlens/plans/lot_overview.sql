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
