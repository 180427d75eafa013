-- Records whose start is more than an hour before the latest start posted earlier (by row_id).
WITH seen AS (
    SELECT row_id, department, lot_no, start_ts,
           max(start_ts) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM lot_history
), late AS (
    SELECT *, date_diff('microsecond', start_ts, seen_max) AS m FROM seen
    WHERE date_diff('microsecond', start_ts, seen_max) > 3600000000
)
SELECT row_id, department, lot_no, start_ts, seen_max,
       CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS lateness_hr
FROM late
