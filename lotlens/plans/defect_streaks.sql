-- Per machine, process and defect mode: at least 3 successive runs that all have the mode.
WITH rows AS (
    SELECT row_id, department, lot_no, process_code, group_customer, model, coalesce(machine_no, 'No M/C') AS machine_no, input_qty, output_qty,
           process_start_ts, def_qty, nullif(replace(def_mode, 'N/A', 'No Defective'), 'No Defective') AS mode
    FROM defect_log
    WHERE department IS NOT NULL AND lot_no IS NOT NULL AND process_code IS NOT NULL AND group_customer IS NOT NULL AND model IS NOT NULL
      AND input_qty IS NOT NULL AND output_qty IS NOT NULL AND coalesce(machine_no, 'No M/C') <> 'No M/C'
), runs AS (
    SELECT department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty, min(process_start_ts) AS ts, min(row_id) AS id
    FROM rows GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER m AS place, lag(lot_no) OVER m AS lot_before, lead(lot_no) OVER m IS NULL AS newest
    FROM runs WINDOW m AS (PARTITION BY department, process_code, machine_no ORDER BY ts, id)
), having_mode AS (
    SELECT p.department, p.process_code, p.machine_no, p.lot_no, p.ts, p.id, p.place, p.lot_before, p.newest, r.mode, coalesce(sum(r.def_qty), 0) AS qty
    FROM placed p JOIN rows r USING (department, lot_no, process_code, group_customer, model, machine_no, input_qty, output_qty)
    WHERE r.mode IS NOT NULL GROUP BY ALL
), grouped AS (
    SELECT *, place - row_number() OVER (PARTITION BY department, process_code, machine_no, mode ORDER BY place) AS streak FROM having_mode
)
SELECT arg_min(id, place) AS first_row_id, department, process_code, machine_no, mode AS def_mode, arg_min(lot_no, place) AS first_lot_no,
       arg_min(ts, place) AS first_ts, arg_max(lot_no, place) AS last_lot_no, arg_max(ts, place) AS last_ts, count(*) AS runs,
       CAST(sum(qty) AS BIGINT) AS def_qty, min(struct_pack(p := place, lot := lot_before)).lot AS lot_before, bool_or(newest) AS ongoing
FROM grouped GROUP BY department, process_code, machine_no, mode, streak HAVING count(*) >= 3
