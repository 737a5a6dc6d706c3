WITH clicked AS (
    SELECT uid, job_id, min(ts) AS clicked_at FROM visitor_clicks GROUP BY ALL
), applied AS (
    SELECT *, (SELECT min(ts) FROM store s WHERE s.uid = c.uid AND s.job_id = c.job_id
               AND custom_track = 'conversion' AND ts >= clicked_at) AS applied_at
    FROM clicked c
), judged AS (
    SELECT *, (SELECT first(custom_track ORDER BY ts DESC, custom_track) FROM store s
               WHERE s.uid = a.uid AND s.job_id = a.job_id
                 AND custom_track IN ('qualified', 'unqualified') AND ts >= applied_at) AS verdict
    FROM applied a
)
SELECT job_id, count(*) AS clicked, count(applied_at) AS converted,
       count(*) FILTER (verdict = 'qualified') AS qualified,
       count(*) FILTER (verdict = 'unqualified') AS unqualified,
       count(applied_at) / count(*) AS conversion_rate
FROM judged GROUP BY job_id
