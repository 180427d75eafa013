-- Per supplier batch: lots and steps that consumed it, its parts and departments.
WITH uses AS (
    SELECT department, lot_no, process_code, material_part, batch
    FROM material_usage,
         unnest([material_lot_1, material_lot_2, material_lot_3, material_lot_4]) AS u(batch)
    WHERE item_kind = 'Material' AND material_part IS NOT NULL AND material_part <> ''
      AND batch IS NOT NULL
)
SELECT batch, count(DISTINCT (department, lot_no)) AS lots,
       count(DISTINCT (department, lot_no, process_code)) AS steps,
       list_sort(list(DISTINCT material_part)) AS parts,
       list_sort(list(DISTINCT department)) AS departments
FROM uses
GROUP BY batch
