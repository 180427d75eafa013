-- Per distinct typed department text: key, history table prefix and defect-table routing.
SELECT department_text, upper(department_text) AS department_key,
       CASE WHEN upper(department_text) IN ('MT600', 'MT700') THEN upper(department_text) || 'A'
            ELSE upper(department_text) END AS history_prefix,
       upper(department_text) = 'MT600' AS defect_special
FROM (SELECT DISTINCT department_text FROM lot_requests WHERE department_text IS NOT NULL)
