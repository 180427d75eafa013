-- The machine downtime report as text, with a notice in place of every NULL.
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
), stats AS (
    SELECT lineinfo_id, bm_time_sum_min, bm_count,
           CAST(sign(bm_time_sum_min) * ((2 * abs(bm_time_sum_min) + bm_count) // (2 * bm_count)) AS BIGINT) AS bm_avg_min
    FROM t
)
SELECT h.row_id,
       coalesce(h.department, '--- No maintenance data ---') AS department,
       coalesce(h.lot_no, '--- No maintenance data ---') AS lot_no,
       coalesce(h.process_code, '--- No maintenance data ---') AS process_code,
       coalesce(h.machine_name, '--- No maintenance data ---') AS machine_name,
       coalesce(CAST(m.lineinfo_id AS VARCHAR), '--- No maintenance data ---') AS lineinfo_id,
       coalesce(CAST(s.bm_time_sum_min AS VARCHAR), '--- No maintenance data ---') AS bm_time_sum_min,
       coalesce(CAST(s.bm_count AS VARCHAR), '--- No maintenance data ---') AS bm_count,
       coalesce(CAST(s.bm_avg_min AS VARCHAR), '--- No maintenance data ---') AS bm_avg_min
FROM lot_history h
LEFT JOIN machine_master m
  ON m.department = h.department AND m.machine_name = h.machine_name AND m.process_code = h.process_code
LEFT JOIN stats s ON s.lineinfo_id = m.lineinfo_id
