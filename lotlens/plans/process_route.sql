-- Processes each lot visited: one row per distinct (department, lot_no, process_code).
SELECT DISTINCT department, lot_no, process_code
FROM lot_history
