-- Per line and calendar day of the request: breakdown repairs and their whole outage minutes.
WITH b AS (
    SELECT lineinfo_id, CAST(requested_ts AS DATE) AS day,
           CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
)
SELECT lineinfo_id, day, count(*) AS breakdowns, CAST(sum(sign(s) * ((abs(s) + 30) // 60)) AS BIGINT) AS minutes
FROM b GROUP BY ALL
