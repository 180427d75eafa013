-- Per lot, the overview step with the largest positive waiting hours; ties to the lowest code.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY department, lot_no, process_code
        ORDER BY recency_key DESC NULLS FIRST, row_id DESC) AS rn
    FROM lot_history
), waits AS (
    SELECT department, lot_no, process_code,
           CAST(round(waiting_days * 24, 2) AS DECIMAL(20, 2)) AS time_waiting_hr
    FROM ranked WHERE rn = 1
), positive AS (
    SELECT *, row_number() OVER (
        PARTITION BY department, lot_no ORDER BY time_waiting_hr DESC, process_code) AS pick
    FROM waits WHERE time_waiting_hr > 0
)
SELECT department, lot_no, process_code, time_waiting_hr FROM positive WHERE pick = 1
