-- Per operator: shifts parted by breaks of at least 8 hours, with the hours in which a visit was running.
WITH visits AS (
    SELECT department, emp_code, epoch_us(start_ts) AS b,
           epoch_us(start_ts) + CAST(greatest(coalesce(actual_days, 0), 0) * 86400000000 AS BIGINT) AS e
    FROM lot_history WHERE emp_code IS NOT NULL
), reached AS (
    SELECT *, max(e) OVER (PARTITION BY department, emp_code ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
    FROM visits
), numbered AS (
    SELECT *, greatest(e - greatest(b, coalesce(until, b)), 0) AS busy,
           sum(CASE WHEN b - until < 28800000000 THEN 0 ELSE 1 END) OVER (PARTITION BY department, emp_code ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS shift
    FROM reached
), shifts AS (
    SELECT department, emp_code, shift, min(b) AS b, max(e) AS e, count(*) AS visits, sum(busy) AS busy FROM numbered GROUP BY ALL
)
SELECT department, emp_code, make_timestamp(b) AS shift_start, make_timestamp(e) AS shift_end, visits, busy / 3600000000.0 AS busy_hr,
       (b - lag(e) OVER (PARTITION BY department, emp_code ORDER BY b)) / 3600000000.0 AS rest_before_hr, busy > 28800000000 AS overloaded
FROM shifts
