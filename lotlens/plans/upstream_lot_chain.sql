-- Lots of the five visits before each visit at the same process, nearest first, over visits from 2025-09-01 on.
WITH seq AS (
    SELECT row_id, department, process_code, lot_no, start_ts,
           coalesce(list_reverse(list(lot_no) OVER w), []) AS upstream_lots,
           first_value(start_ts) OVER w AS farthest_ts
    FROM lot_history
    WHERE start_ts >= TIMESTAMP '2025-09-01 00:00:00'
    WINDOW w AS (
        PARTITION BY department, process_code
        ORDER BY start_ts, recency_key NULLS LAST, order_key3 NULLS LAST, order_key4 NULLS LAST, row_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
), gaps AS (
    SELECT *, date_diff('microsecond', farthest_ts, start_ts) AS m FROM seq
)
SELECT row_id, department, process_code, lot_no, upstream_lots,
       CAST(len(list_distinct(list_filter(upstream_lots, lambda x: x <> lot_no))) AS INTEGER) AS other_lots,
       CAST(CAST(sign(m) * ((abs(m) + 18000000) // 36000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS reach_hr
FROM gaps
