-- Steps and lots by department, process and the status label of each step's latest visit.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY department, lot_no, process_code
        ORDER BY recency_key DESC NULLS FIRST, row_id DESC) AS rn
    FROM lot_history
)
SELECT department, process_code,
       CASE status_code WHEN 0 THEN 'WIP' WHEN 1 THEN 'Completed' WHEN 8 THEN 'Lot Out'
                        WHEN 9 THEN 'Lot Remove' ELSE '---Error---' END AS lot_status,
       count(*) AS steps, count(DISTINCT lot_no) AS lots
FROM ranked WHERE rn = 1
GROUP BY ALL
