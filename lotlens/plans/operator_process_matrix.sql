-- Per operator and calendar month: the distinct processes the operator ran.
SELECT department, emp_code, CAST(date_trunc('month', start_ts) AS DATE) AS month,
       count(DISTINCT process_code) AS processes, list_sort(list(DISTINCT process_code)) AS process_codes
FROM lot_history WHERE emp_code IS NOT NULL GROUP BY ALL
