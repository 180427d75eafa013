-- Codes used by visits that a master leaves unresolved or resolves more than once, with visit counts.
WITH pm AS (SELECT department, process_code, count(*) AS n FROM process_master GROUP BY ALL),
mm AS (SELECT department, machine_name, process_code, count(*) AS n FROM machine_master GROUP BY ALL),
proc AS (
    SELECT h.department, CASE WHEN pm.n IS NULL THEN 'process' ELSE 'process_duplicate' END AS kind,
           h.process_code AS code, count(*) AS visits
    FROM lot_history h LEFT JOIN pm ON pm.department = h.department AND pm.process_code = h.process_code
    WHERE pm.n IS NULL OR pm.n >= 2
    GROUP BY ALL
), lt AS (
    SELECT h.department, 'lot_type' AS kind, CAST(h.lot_type_code AS VARCHAR) AS code, count(*) AS visits
    FROM lot_history h
    WHERE h.lot_type_code IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM lot_type_master t WHERE t.department = h.department AND t.lot_type_code = h.lot_type_code)
    GROUP BY ALL
), mach AS (
    SELECT h.department, CASE WHEN mm.n IS NULL THEN 'machine' ELSE 'machine_duplicate' END AS kind,
           h.machine_name || '@' || h.process_code AS code, count(*) AS visits
    FROM lot_history h
    LEFT JOIN mm ON mm.department = h.department AND mm.machine_name = h.machine_name AND mm.process_code = h.process_code
    WHERE h.machine_name IS NOT NULL AND (mm.n IS NULL OR mm.n >= 2)
    GROUP BY ALL
)
SELECT * FROM proc UNION ALL SELECT * FROM lt UNION ALL SELECT * FROM mach
