-- Per lot: span of starts in hours, distinct steps, visits and the status of the latest-started record.
WITH lots AS (
    SELECT department, lot_no, min(start_ts) AS first_start, max(start_ts) AS last_start,
           count(DISTINCT process_code) AS steps, count(*) AS visits,
           arg_max_null(status_code, (start_ts, row_id)) AS status_code
    FROM lot_history GROUP BY ALL
), spans AS (
    SELECT *, date_diff('microsecond', first_start, last_start) AS m FROM lots
)
SELECT department, lot_no, first_start, last_start,
       CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS lead_time_hr,
       steps, visits,
       CASE status_code WHEN 0 THEN 'WIP' WHEN 1 THEN 'Completed' WHEN 8 THEN 'Lot Out'
                        WHEN 9 THEN 'Lot Remove' ELSE '---Error---' END AS status_last
FROM spans
