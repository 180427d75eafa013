-- Each usable material row once, numbered within its step by row_id, with all four batches.
SELECT department, lot_no, process_code,
       CAST(row_number() OVER (PARTITION BY department, lot_no, process_code ORDER BY row_id) AS INTEGER) AS slot,
       material_part AS mat_part, material_desc AS mat_desc,
       [material_lot_1, material_lot_2, material_lot_3, material_lot_4] AS mat_lot
FROM material_usage
WHERE item_kind = 'Material' AND material_part IS NOT NULL AND material_part <> ''
