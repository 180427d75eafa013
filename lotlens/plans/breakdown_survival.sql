-- Per line: the chance of 1 to 30 more days without a breakdown from 2025-12-10 12:00, by the product-limit estimate.
WITH outages AS (
    SELECT lineinfo_id, requested_ts AS b, recovered_ts AS e FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts >= requested_ts AND requested_ts < TIMESTAMP '2025-12-10 12:00:00'
), marked AS (
    SELECT *, CASE WHEN b <= max(e) OVER (PARTITION BY lineinfo_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh
    FROM outages
), numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY lineinfo_id ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS k FROM marked
), merged AS (
    SELECT lineinfo_id, k, epoch_us(min(b)) AS b, epoch_us(max(e)) AS e FROM numbered GROUP BY ALL
), runs AS (
    SELECT lineinfo_id, lead(b) OVER (PARTITION BY lineinfo_id ORDER BY b) - e AS len FROM merged
), lines AS (
    SELECT lineinfo_id, greatest(epoch_us(TIMESTAMP '2025-12-10 12:00:00') - max(e), 0) AS age,
           max(e) < epoch_us(TIMESTAMP '2025-12-10 12:00:00') AS running, count(*) - 1 AS finished_runs
    FROM merged GROUP BY lineinfo_id
), steps AS (
    SELECT r.lineinfo_id, r.len, count(*) AS ended,
           (SELECT count(*) FROM runs o WHERE o.lineinfo_id = r.lineinfo_id AND o.len >= r.len) + CAST(any_value(l.running AND l.age >= r.len) AS INT) AS at_risk
    FROM runs r JOIN lines l USING (lineinfo_id) WHERE r.len IS NOT NULL GROUP BY r.lineinfo_id, r.len
)
SELECT l.lineinfo_id, CAST(d AS INT) AS days_ahead, finished_runs, age / 3600000000.0 AS age_hr,
       CAST(coalesce(product(1 - CAST(ended AS DOUBLE) / at_risk) FILTER (WHERE len <= age + d * 86400000000), 1) AS DOUBLE)
       / coalesce(product(1 - CAST(ended AS DOUBLE) / at_risk) FILTER (WHERE len <= age), 1) AS chance
FROM lines l CROSS JOIN range(1, 31) AS r(d) LEFT JOIN steps s ON s.lineinfo_id = l.lineinfo_id
GROUP BY l.lineinfo_id, d, finished_runs, age
