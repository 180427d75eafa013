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
