-- Per line: breakdown minutes per day in the 7 days before as_of against the 23 days before those.
WITH b AS (
    SELECT lineinfo_id, requested_ts >= TIMESTAMP '2025-12-03 12:00:00' AS recent,
           CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
      AND requested_ts >= TIMESTAMP '2025-11-10 12:00:00'
), t AS (
    SELECT lineinfo_id,
           count(*) FILTER (WHERE recent) AS recent_count,
           count(*) FILTER (WHERE NOT recent) AS earlier_count,
           coalesce(sum(sign(s) * ((abs(s) + 30) // 60)) FILTER (WHERE recent), 0) AS rm,
           coalesce(sum(sign(s) * ((abs(s) + 30) // 60)) FILTER (WHERE NOT recent), 0) AS em
    FROM b GROUP BY lineinfo_id
)
SELECT lineinfo_id, recent_count, earlier_count,
       CAST(rm AS DOUBLE) / 7 AS recent_min_per_day,
       CAST(em AS DOUBLE) / 23 AS earlier_min_per_day,
       CAST(rm AS DOUBLE) / 7 > CAST(em AS DOUBLE) / 23 AS increasing
FROM t
