-- Per line: breakdown minutes, count and rounded average since 2025-11-10 12:00 (30 days before as_of).
WITH b AS (
    SELECT lineinfo_id,
           CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
      AND requested_ts >= TIMESTAMP '2025-11-10 12:00:00'
), t AS (
    SELECT lineinfo_id, CAST(sum(sign(s) * ((abs(s) + 30) // 60)) AS BIGINT) AS bm_time_sum_min,
           count(*) AS bm_count
    FROM b GROUP BY lineinfo_id
)
SELECT lineinfo_id, bm_time_sum_min, bm_count,
       CAST(sign(bm_time_sum_min) * ((2 * abs(bm_time_sum_min) + bm_count) // (2 * bm_count)) AS BIGINT) AS bm_avg_min
FROM t
