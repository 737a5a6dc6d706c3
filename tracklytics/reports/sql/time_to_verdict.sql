WITH applied AS (
    SELECT uid, job_id, min(ts) AS applied_at FROM store
    WHERE uid IS NOT NULL AND custom_track = 'conversion' GROUP BY ALL
), waits AS (
    SELECT job_id, (SELECT (epoch_us(min(ts)) - epoch_us(applied_at)) // 1000000 FROM store s
                    WHERE s.uid = a.uid AND s.job_id = a.job_id AND ts >= applied_at
                      AND custom_track IN ('qualified', 'unqualified')) AS wait
    FROM applied a
)
SELECT company_id, count(*) AS applications, count(*) - count(wait) AS pending,
       list_sort(list(wait))[(count(wait) + 1) // 2] AS p50_seconds,
       list_sort(list(wait))[(count(wait) * 9 + 9) // 10] AS p90_seconds, max(wait) AS max_seconds
FROM waits JOIN links USING (job_id) GROUP BY company_id
