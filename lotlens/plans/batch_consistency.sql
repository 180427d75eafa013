-- Per lot step and part: sorted distinct batches over the four batch columns and a mixed flag.
WITH g AS (
    SELECT department, lot_no, process_code, material_part,
           list_sort(list_distinct(flatten(list(
               list_filter([material_lot_1, material_lot_2, material_lot_3, material_lot_4], lambda x: x IS NOT NULL)
           )))) AS batches
    FROM material_usage
    WHERE item_kind = 'Material' AND material_part IS NOT NULL AND material_part <> ''
    GROUP BY ALL
)
SELECT department, lot_no, process_code, material_part, batches,
       CAST(len(batches) AS INTEGER) AS batch_count, len(batches) > 1 AS mixed
FROM g
