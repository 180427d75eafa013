-- Streamed requests labelled exactly as the batch validation labels them.
WITH k AS (
    SELECT request_ts, requester, lot_text, department_text,
           upper(lot_text) AS lot_key, upper(department_text) AS department_key
    FROM lot_requests
)
SELECT request_ts, requester, lot_text, department_text, lot_key, department_key,
       CASE WHEN coalesce(lot_text, '') = '' OR coalesce(department_text, '') = '' THEN 'missing'
            WHEN regexp_full_match(lot_key, '[A-Z0-9]+') AND regexp_matches(lot_key, '[A-Z]')
                 AND regexp_matches(lot_key, '[0-9]') AND regexp_full_match(department_key, 'MT[A-Z0-9]+')
            THEN 'valid'
            ELSE 'malformed' END AS verdict
FROM k
