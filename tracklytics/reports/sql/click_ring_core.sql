-- Each step recounts the surviving pairs; a step in which all pairs pass is the last.
WITH RECURSIVE peeled(uid, job_id, clicks, visitor_jobs, job_visitors, settled) AS (
    SELECT uid, job_id, count(*), 2::BIGINT, 2::BIGINT, false
    FROM visitor_clicks GROUP BY uid, job_id HAVING count(*) >= 4
    UNION ALL
    SELECT *, bool_and(visitor_jobs > 1 AND job_visitors > 1) OVER ()
    FROM (SELECT uid, job_id, clicks, count(*) OVER (PARTITION BY uid) AS visitor_jobs,
                 count(*) OVER (PARTITION BY job_id) AS job_visitors
          FROM peeled WHERE NOT settled AND peeled.visitor_jobs > 1 AND peeled.job_visitors > 1)
)
SELECT * EXCLUDE (settled) FROM peeled WHERE settled
