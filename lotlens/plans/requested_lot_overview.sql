-- Lot overview rows of every lot named by a valid request (upper-cased keys, exact match).
WITH k AS (
    SELECT upper(lot_text) AS lot_key, upper(department_text) AS department_key, lot_text, department_text
    FROM lot_requests
), wanted AS (
    SELECT DISTINCT department_key AS department, lot_key AS lot_no FROM k
    WHERE coalesce(lot_text, '') <> '' AND coalesce(department_text, '') <> ''
      AND regexp_full_match(lot_key, '[A-Z0-9]+') AND regexp_matches(lot_key, '[A-Z]')
      AND regexp_matches(lot_key, '[0-9]') AND regexp_full_match(department_key, 'MT[A-Z0-9]+')
), ranked AS (
    SELECT h.*, row_number() OVER (
        PARTITION BY h.department, h.lot_no, h.process_code
        ORDER BY h.recency_key DESC NULLS FIRST, h.row_id DESC) AS rn
    FROM lot_history h SEMI JOIN wanted w ON w.department = h.department AND w.lot_no = h.lot_no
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
