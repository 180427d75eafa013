-- Defect and material records without a visit of their lot step, and the lot probably meant.
WITH records AS (
    SELECT 'defect_log' AS source, row_id, department, lot_no, process_code FROM defect_log
    UNION ALL
    SELECT 'material_usage', row_id, department, lot_no, process_code FROM material_usage
), unmatched AS (
    SELECT * FROM records r WHERE NOT EXISTS (
        SELECT 1 FROM lot_history h
        WHERE h.department = r.department AND h.lot_no = r.lot_no AND h.process_code = r.process_code)
), named AS (
    SELECT u.*,
           EXISTS (SELECT 1 FROM lot_history h WHERE h.department = u.department AND h.lot_no = u.lot_no) AS known,
           (SELECT min(h.lot_no) FROM lot_history h
            WHERE h.department = u.department AND trim(h.lot_no, ' ') = trim(u.lot_no, ' ')) AS meant
    FROM unmatched u
)
SELECT source, row_id, department, lot_no, process_code,
       CASE WHEN known THEN 'process' WHEN meant IS NOT NULL THEN 'padding' ELSE 'unknown' END AS reason,
       CASE WHEN known THEN lot_no ELSE meant END AS probable_lot_no
FROM named
