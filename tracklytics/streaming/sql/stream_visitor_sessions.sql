WITH marked AS (
    SELECT *, coalesce(ts - INTERVAL 30 MINUTE > lag(ts) OVER (PARTITION BY uid ORDER BY ts), true)
        AS opens
    FROM sent WHERE uid IS NOT NULL
)
SELECT uid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid ORDER BY ts) AS session_no
      FROM marked)
GROUP BY uid, session_no
