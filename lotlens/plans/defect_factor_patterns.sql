-- Per process: operator, machine and batch combinations of at least 5 runs since 2025-09-01 12:00 with a higher defect ratio than their parts.
WITH runs AS (
    SELECT department, lot_no, process_code, group_customer, model, coalesce(machine_no, 'No M/C') AS machine, input_qty, output_qty,
           coalesce(sum(def_qty) FILTER (WHERE replace(def_mode, 'N/A', 'No Defective') <> 'No Defective'), 0) AS def_qty
    FROM defect_log
    WHERE process_start_ts >= TIMESTAMP '2025-09-01 12:00:00'
      AND department IS NOT NULL AND lot_no IS NOT NULL AND process_code IS NOT NULL
      AND group_customer IS NOT NULL AND model IS NOT NULL AND input_qty IS NOT NULL AND output_qty IS NOT NULL
    GROUP BY ALL
), operators AS (
    SELECT department, lot_no, process_code, emp_code AS operator FROM lot_history
    QUALIFY row_number() OVER (PARTITION BY department, lot_no, process_code ORDER BY recency_key DESC NULLS FIRST, row_id DESC) = 1
), batches AS (
    SELECT DISTINCT department, lot_no, process_code, batch
    FROM material_usage, unnest([material_lot_1, material_lot_2, material_lot_3, material_lot_4]) AS u(batch)
    WHERE item_kind = 'Material' AND material_part <> '' AND batch IS NOT NULL
), known AS (
    SELECT r.*, o.operator, row_number() OVER () AS run FROM runs r LEFT JOIN operators o USING (department, lot_no, process_code)
), shown AS (
    SELECT k.run, k.department, k.process_code, k.operator, k.machine, b.batch, k.input_qty, k.def_qty
    FROM known k LEFT JOIN batches b USING (department, lot_no, process_code)
), sets AS (
    SELECT DISTINCT run, department, process_code, CASE WHEN o THEN operator END AS operator, CASE WHEN m THEN machine END AS machine,
           CASE WHEN b THEN batch END AS batch, input_qty, def_qty
    FROM shown, (VALUES (true), (false)) AS x(o), (VALUES (true), (false)) AS y(m), (VALUES (true), (false)) AS z(b)
    WHERE (NOT o OR operator IS NOT NULL) AND (NOT b OR batch IS NOT NULL)
), totals AS (
    SELECT department, process_code, operator, machine, batch, count(*) AS runs, CAST(sum(input_qty) AS BIGINT) AS input_qty,
           CAST(sum(def_qty) AS BIGINT) AS def_qty, CASE WHEN sum(input_qty) <> 0 THEN CAST(sum(def_qty) AS DOUBLE) / sum(input_qty) END AS def_ratio,
           CAST(operator IS NOT NULL AS INT) + CAST(machine IS NOT NULL AS INT) + CAST(batch IS NOT NULL AS INT) AS size
    FROM sets GROUP BY department, process_code, operator, machine, batch
), compared AS (
    SELECT t.department, t.process_code, t.operator, t.machine, t.batch, t.runs, t.input_qty, t.def_qty, t.def_ratio, max(p.def_ratio) AS part_ratio
    FROM totals t JOIN totals p ON p.department = t.department AND p.process_code = t.process_code AND p.size BETWEEN 1 AND t.size - 1
        AND (p.operator IS NULL OR p.operator = t.operator) AND (p.machine IS NULL OR p.machine = t.machine) AND (p.batch IS NULL OR p.batch = t.batch)
    WHERE t.size >= 2 AND t.runs >= 5 GROUP BY ALL
)
SELECT c.*, w.def_ratio AS process_ratio FROM compared c JOIN totals w ON w.department = c.department AND w.process_code = c.process_code AND w.size = 0
WHERE c.def_ratio > c.part_ratio
