-- Every defect record with the no-defect mode normalised, machine defaulted and a defect flag.
SELECT row_id, department, lot_no, process_code, process_start_ts,
       coalesce(machine_no, 'No M/C') AS machine_no,
       replace(def_mode, 'N/A', 'No Defective') AS def_mode, def_qty,
       (def_mode IS NOT NULL AND replace(def_mode, 'N/A', 'No Defective') <> 'No Defective') AS is_defect
FROM defect_log
