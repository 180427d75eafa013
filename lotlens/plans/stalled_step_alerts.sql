-- Visits after which a lot had no other for more than 24 hours, at 2025-12-10 12:00.
WITH visits AS (
    SELECT * FROM lot_history WHERE start_ts <= TIMESTAMP '2025-12-10 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY department, lot_no, start_ts ORDER BY row_id DESC) = 1
), followed AS (
    SELECT *, lead(start_ts) OVER (PARTITION BY department, lot_no ORDER BY start_ts) AS resumed_ts FROM visits
), timed AS (
    SELECT *, date_diff('microsecond', start_ts, coalesce(resumed_ts, TIMESTAMP '2025-12-10 12:00:00')) AS us FROM followed
    WHERE resumed_ts IS NOT NULL OR status_code = 0
)
SELECT row_id, department, lot_no, process_code, start_ts, resumed_ts, CAST((us + 18000000) // 36000000 * 0.01 AS DECIMAL(20, 2)) AS stalled_hr
FROM timed WHERE us > 86400000000
