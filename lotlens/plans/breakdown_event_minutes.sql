-- Breakdown repairs (loss code exactly WR, with lot and recovery) and their whole outage minutes.
WITH b AS (
    SELECT row_id, lineinfo_id, lot_no, requested_ts,
           CAST(floor(epoch_us(recovered_ts) / 1000000) - floor(epoch_us(requested_ts) / 1000000) AS BIGINT) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
)
SELECT row_id, lineinfo_id, lot_no, requested_ts,
       CAST(sign(s) * ((abs(s) + 30) // 60) AS BIGINT) AS minutes
FROM b
