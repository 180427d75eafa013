-- Steps whose latest visit is work in progress, aged at 2025-12-10 12:00.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY department, lot_no, process_code
        ORDER BY recency_key DESC NULLS FIRST, row_id DESC) AS rn
    FROM lot_history
), wip AS (
    SELECT department, lot_no, process_code, start_ts,
           date_diff('microsecond', start_ts, TIMESTAMP '2025-12-10 12:00:00') AS m
    FROM ranked
    WHERE rn = 1 AND status_code = 0 AND start_ts <= TIMESTAMP '2025-12-10 12:00:00'
), names AS (
    SELECT department, process_code, list_sort(list(DISTINCT process_name)) AS process_names
    FROM process_master GROUP BY ALL
)
SELECT w.department, w.lot_no, w.process_code, w.start_ts,
       CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS age_hr,
       coalesce(n.process_names, CAST([] AS VARCHAR[])) AS process_names
FROM wip w LEFT JOIN names n ON n.department = w.department AND n.process_code = w.process_code
