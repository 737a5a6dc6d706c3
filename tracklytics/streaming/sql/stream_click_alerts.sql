WITH clicks AS (FROM sent WHERE custom_track = 'click' AND uid IS NOT NULL),
loads AS (
    SELECT c.uid, c.appended_at, count(DISTINCT e.payload) AS recent
    FROM clicks c
    JOIN clicks e ON e.uid = c.uid AND e.appended_at <= c.appended_at
        AND e.appended_at > c.appended_at - INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT uid, date_trunc('minute', appended_at) AS minute_start, max(recent) AS clicks
FROM loads WHERE recent >= 5 GROUP BY ALL
