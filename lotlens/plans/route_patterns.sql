-- Per lot: where its route first goes another way than at least 95% of the lots with the same route so far.
WITH moved AS (
    SELECT department, lot_no, start_ts, process_code, lag(process_code) OVER (PARTITION BY department, lot_no ORDER BY start_ts, process_code) AS previous
    FROM lot_history
), steps AS (
    SELECT department, lot_no, process_code, row_number() OVER (PARTITION BY department, lot_no ORDER BY start_ts, process_code) AS place
    FROM moved WHERE previous IS DISTINCT FROM process_code
), routes AS (  -- beyond 60 places no 20 lots have the same route
    SELECT *, list(process_code) OVER (PARTITION BY department, lot_no ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM steps WHERE place <= 60
), branches AS (
    SELECT department, before, process_code, count(*) AS lots FROM routes GROUP BY ALL
), forks AS (
    SELECT *, sum(lots) OVER (PARTITION BY department, before) AS company,
           first_value(process_code) OVER (PARTITION BY department, before ORDER BY lots DESC, process_code) AS usual_process
    FROM branches
), leaving AS (
    SELECT r.department, r.lot_no, r.place, r.process_code, f.usual_process, f.company FROM routes r JOIN forks f
        ON f.department = r.department AND f.before IS NOT DISTINCT FROM r.before AND f.process_code = r.process_code
    WHERE f.lots < 0.05 * f.company
    QUALIFY row_number() OVER (PARTITION BY r.department, r.lot_no ORDER BY r.place) = 1
), lots AS (
    SELECT department, lot_no, max(place) AS places FROM steps GROUP BY ALL
)
SELECT department, lot_no, places, l.place AS leaves_at, l.process_code, l.usual_process, CAST(l.company AS BIGINT) AS company
FROM lots LEFT JOIN leaving l USING (department, lot_no)
