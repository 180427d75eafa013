-- Per department, process and calendar day of the run start: records, defect rows and their quantity.
WITH n AS (
    SELECT department, process_code, CAST(process_start_ts AS DATE) AS day, def_qty,
           replace(def_mode, 'N/A', 'No Defective') AS mode
    FROM defect_log
)
SELECT department, process_code, day, count(*) AS records,
       count(*) FILTER (WHERE mode IS NOT NULL AND mode <> 'No Defective') AS defect_rows,
       CAST(coalesce(sum(def_qty) FILTER (WHERE mode IS NOT NULL AND mode <> 'No Defective'), 0) AS BIGINT) AS def_qty
FROM n GROUP BY ALL
