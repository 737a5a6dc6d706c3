WITH marked AS (
    SELECT *, coalesce(ts - INTERVAL 30 MINUTE
                       > lag(ts) OVER (PARTITION BY uid ORDER BY ts, job_id, event_date), true)
                           AS opens
    FROM store WHERE uid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid ORDER BY ts) AS session_no FROM marked
)
SELECT uid, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions, count(DISTINCT job_id) AS jobs,
       first(job_id ORDER BY ts, job_id) AS entry_job_id,
       first(publisher_id ORDER BY ts, job_id, event_date) AS entry_publisher_id,
       last(job_id ORDER BY ts, job_id) AS exit_job_id
FROM numbered GROUP BY ALL
