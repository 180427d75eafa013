-- Per line: requests open at 2025-12-10 12:00, open breakdowns, and the oldest one's age in hours.
WITH o AS (
    SELECT lineinfo_id, count(*) AS open_requests,
           count(*) FILTER (WHERE loss_code = 'WR') AS open_breakdowns,
           min(requested_ts) AS oldest_requested_ts
    FROM maintenance_log
    WHERE requested_ts <= TIMESTAMP '2025-12-10 12:00:00'
      AND (recovered_ts IS NULL OR recovered_ts > TIMESTAMP '2025-12-10 12:00:00')
    GROUP BY lineinfo_id
), a AS (
    SELECT *, date_diff('microsecond', oldest_requested_ts, TIMESTAMP '2025-12-10 12:00:00') AS m FROM o
)
SELECT lineinfo_id, open_requests, open_breakdowns, oldest_requested_ts,
       CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS oldest_age_hr
FROM a
