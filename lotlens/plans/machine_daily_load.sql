-- Per machine, process and calendar day: visits, lots and exact processing hours.
SELECT department, machine_name, process_code, CAST(start_ts AS DATE) AS day, count(*) AS visits,
       count(DISTINCT lot_no) AS lots, CAST(sum(actual_days * 24) AS DECIMAL(38, 6)) AS actual_hr
FROM lot_history
WHERE machine_name IS NOT NULL
GROUP BY ALL
