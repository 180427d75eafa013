-- Daily defect ratio of each process since 2025-09-01 12:00 against limits from its day-to-day change.
WITH rows AS (
    SELECT department, lot_no, process_code, group_customer, model, coalesce(machine_no, 'No M/C') AS machine_no,
           input_qty, output_qty, def_qty, process_start_ts, replace(def_mode, 'N/A', 'No Defective') AS def_mode,
           coalesce(def_mode, 'N/A') <> 'N/A' AND replace(def_mode, 'N/A', 'No Defective') <> 'No Defective' AS is_defect
    FROM defect_log
    WHERE process_start_ts >= TIMESTAMP '2025-09-01 12:00:00'
      AND department IS NOT NULL AND lot_no IS NOT NULL AND process_code IS NOT NULL
      AND group_customer IS NOT NULL AND model IS NOT NULL AND input_qty IS NOT NULL AND output_qty IS NOT NULL
), runs AS (
    SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty,
           min(process_start_ts) AS run_ts, coalesce(sum(def_qty) FILTER (WHERE is_defect), 0) AS def_qty
    FROM rows GROUP BY ALL
), days AS (
    SELECT department, process_code, CAST(run_ts AS DATE) AS day, count(*) AS runs,
           CAST(sum(input_qty) AS BIGINT) AS input_qty, CAST(sum(def_qty) AS BIGINT) AS def_qty,
           CASE WHEN sum(input_qty) <> 0 THEN CAST(sum(def_qty) AS DOUBLE) / sum(input_qty) END AS def_ratio
    FROM runs GROUP BY department, process_code, day
), steps AS (
    SELECT department, process_code, def_ratio,
           abs(def_ratio - lag(def_ratio) OVER (PARTITION BY department, process_code ORDER BY day)) AS step
    FROM days WHERE def_ratio IS NOT NULL
), limits AS (
    SELECT department, process_code, avg(def_ratio) AS center, avg(step) AS change FROM steps GROUP BY ALL
), charted AS (
    SELECT days.*, center, change, CASE WHEN change IS NOT NULL THEN greatest(center - 2.66 * change, 0) END AS lower,
           center + 2.66 * change AS upper
    FROM days LEFT JOIN limits ON limits.department = days.department AND limits.process_code = days.process_code
)
SELECT *, CASE WHEN def_ratio IS NULL OR change IS NULL THEN NULL WHEN change = 0 THEN false
               ELSE def_ratio < lower OR def_ratio > upper END AS out_of_control
FROM charted
