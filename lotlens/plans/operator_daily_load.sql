-- Per operator and calendar day: visits, lots, processes and exact processing hours.
SELECT department, emp_code, CAST(start_ts AS DATE) AS day, count(*) AS visits,
       count(DISTINCT lot_no) AS lots, count(DISTINCT process_code) AS processes,
       CAST(sum(actual_days * 24) AS DECIMAL(38, 6)) AS actual_hr
FROM lot_history
WHERE emp_code IS NOT NULL
GROUP BY ALL
