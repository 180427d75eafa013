-- Per line: the day before 2025-12-10 from which its daily breakdown minutes are higher than before.
WITH events AS (
    SELECT lineinfo_id, CAST(requested_ts AS DATE) AS day,
           date_diff('second', date_trunc('second', requested_ts), date_trunc('second', recovered_ts)) AS s
    FROM maintenance_log
    WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL AND requested_ts < TIMESTAMP '2025-12-10 00:00:00'
), days AS (
    SELECT l.lineinfo_id, CAST(d.day AS DATE) AS day, CAST(coalesce(sum(sign(s) * ((abs(s) + 30) // 60)), 0) AS HUGEINT) AS x
    FROM (SELECT DISTINCT lineinfo_id FROM events) l
    CROSS JOIN (SELECT unnest(generate_series((SELECT CAST(min(day) AS TIMESTAMP) FROM events), TIMESTAMP '2025-12-09', INTERVAL 1 DAY)) AS day) d
    LEFT JOIN events e ON e.lineinfo_id = l.lineinfo_id AND e.day = d.day
    GROUP BY ALL
), splits AS (
    SELECT b.lineinfo_id, b.day, count(*) FILTER (WHERE a.day < b.day) AS n1, count(*) FILTER (WHERE a.day >= b.day) AS n2,
           coalesce(sum(a.x) FILTER (WHERE a.day < b.day), 0) AS s1, sum(a.x) FILTER (WHERE a.day >= b.day) AS s2,
           CAST(sum(a.x * a.x) AS DOUBLE) - CAST(sum(a.x) AS DOUBLE) ^ 2 / count(*) AS spread
    FROM days b JOIN days a USING (lineinfo_id) GROUP BY ALL
), gains AS (
    SELECT *, CAST(n1 * s2 - n2 * s1 AS HUGEINT) AS rise, CAST(n1 * n2 AS HUGEINT) AS sides FROM splits
    WHERE n1 >= 7 AND n2 >= 7 AND n1 * s2 > n2 * s1
), best AS (
    SELECT *, row_number() OVER (PARTITION BY lineinfo_id ORDER BY rise * rise // sides DESC,
                                 CAST(rise * rise % sides AS DOUBLE) / CAST(sides AS DOUBLE) DESC, day) AS place
    FROM gains
)
SELECT l.lineinfo_id, day AS change_day, CAST(s1 AS DOUBLE) / n1 AS before_min_per_day, CAST(s2 AS DOUBLE) / n2 AS after_min_per_day,
       CAST(rise AS DOUBLE) ^ 2 / CAST(sides AS DOUBLE) / (n1 + n2) / spread AS explained
FROM (SELECT DISTINCT lineinfo_id FROM events) l LEFT JOIN best ON best.lineinfo_id = l.lineinfo_id AND place = 1
