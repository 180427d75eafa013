-- Preceding visit at the process, gap in hours and newest-first rank, over visits from 2025-09-01 on.
WITH seq AS (
    SELECT row_id, department, process_code, lot_no, start_ts,
           lag(lot_no) OVER w AS previous_lot_no,
           lag(start_ts) OVER w AS previous_start_ts,
           CAST(row_number() OVER (
               PARTITION BY department, process_code
               ORDER BY start_ts DESC, recency_key DESC NULLS FIRST, order_key3 DESC NULLS FIRST,
                        order_key4 DESC NULLS FIRST, row_id DESC
           ) AS INTEGER) AS recency_rank
    FROM lot_history
    WHERE start_ts >= TIMESTAMP '2025-09-01 00:00:00'
    WINDOW w AS (
        PARTITION BY department, process_code
        ORDER BY start_ts, recency_key NULLS LAST, order_key3 NULLS LAST, order_key4 NULLS LAST, row_id
    )
), gaps AS (
    SELECT *, date_diff('microsecond', previous_start_ts, start_ts) AS m FROM seq
)
SELECT row_id, department, process_code, lot_no, start_ts, previous_lot_no, previous_start_ts,
       CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS gap_hr,
       recency_rank
FROM gaps
