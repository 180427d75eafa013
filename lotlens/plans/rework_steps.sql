-- Lot steps with more than one visit record.
SELECT department, lot_no, process_code, count(*) AS visits, count(DISTINCT start_ts) AS distinct_starts,
       min(start_ts) AS first_start, max(start_ts) AS last_start
FROM lot_history
GROUP BY ALL
HAVING count(*) > 1
