WITH shares AS (
    SELECT a.dates, c.publisher AS publisher_id, (a.event_date, a.ts, a.job_id) AS application,
           1 / count(*) OVER (PARTITION BY a.event_date, a.ts, a.job_id) AS share
    FROM store a
    LEFT JOIN store_clicks c ON c.uid = a.uid AND c.ts BETWEEN a.ts - INTERVAL 168 HOUR AND a.ts
    WHERE a.custom_track = 'conversion'
)
SELECT dates, publisher_id, sum(share) AS credit,
       count(DISTINCT application) AS assisted_conversions
FROM shares GROUP BY ALL
