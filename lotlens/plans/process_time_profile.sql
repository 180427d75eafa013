-- Per department and process, waiting and processing hours of visits from 2025-09-01 on.
SELECT department, process_code, count(*) AS visits, count(DISTINCT lot_no) AS lots,
       avg(CAST(waiting_days AS DOUBLE) * 24) AS avg_wait_hr,
       max(CAST(waiting_days AS DOUBLE) * 24) AS max_wait_hr,
       avg(CAST(actual_days AS DOUBLE) * 24) AS avg_actual_hr,
       count(*) FILTER (WHERE waiting_days < 0) AS early_starts
FROM lot_history
WHERE start_ts >= TIMESTAMP '2025-09-01 00:00:00'
GROUP BY ALL
