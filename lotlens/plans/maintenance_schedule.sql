-- Per line: planned services before 2025-12-10 12:00, their median interval, and breakdowns since the last one.
WITH known AS (
    SELECT * FROM maintenance_log WHERE requested_ts < TIMESTAMP '2025-12-10 12:00:00'
), spaced AS (
    SELECT lineinfo_id, requested_ts,
           date_diff('microsecond', lag(requested_ts) OVER (PARTITION BY lineinfo_id ORDER BY requested_ts), requested_ts) / 3600000000.0 AS hours
    FROM (SELECT DISTINCT lineinfo_id, requested_ts FROM known WHERE loss_code = 'PM')
), services AS (
    SELECT lineinfo_id, count(*) AS services, max(requested_ts) AS last_service_ts, median(hours) AS interval_hr FROM spaced GROUP BY lineinfo_id
), breakdowns AS (
    SELECT lineinfo_id, requested_ts, date_diff('second', date_trunc('second', requested_ts), date_trunc('second', recovered_ts)) AS s
    FROM known WHERE loss_code = 'WR' AND lot_no IS NOT NULL AND recovered_ts IS NOT NULL
), lines AS (
    SELECT lineinfo_id, services, last_service_ts, interval_hr,
           date_diff('microsecond', last_service_ts, TIMESTAMP '2025-12-10 12:00:00') / 3600000000.0 AS since_hr
    FROM (SELECT DISTINCT lineinfo_id FROM known) LEFT JOIN services USING (lineinfo_id)
)
SELECT l.lineinfo_id, coalesce(any_value(services), 0) AS services, any_value(last_service_ts) AS last_service_ts, any_value(interval_hr) AS interval_hr,
       any_value(since_hr) AS since_hr, any_value(since_hr > interval_hr) AS overdue, count(b.requested_ts) AS breakdowns_since,
       CAST(coalesce(sum(sign(s) * ((abs(s) + 30) // 60)), 0) AS BIGINT) AS bm_time_since_min
FROM lines l LEFT JOIN breakdowns b ON b.lineinfo_id = l.lineinfo_id AND (last_service_ts IS NULL OR b.requested_ts > last_service_ts)
GROUP BY l.lineinfo_id
