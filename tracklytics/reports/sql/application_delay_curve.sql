WITH journeys AS (
    SELECT publisher, ts,
           (SELECT min(a.ts) FROM store a WHERE a.custom_track = 'conversion' AND a.uid = c.uid
              AND a.job_id = c.job_id AND a.ts >= c.ts) AS applied_at
    FROM (FROM visitor_clicks
          QUALIFY row_number() OVER (PARTITION BY uid, job_id ORDER BY ts, publisher DESC) = 1) c
),
waits AS (
    SELECT publisher, applied_at IS NOT NULL AS has_applied,
           floor((epoch_us(coalesce(applied_at,
               (SELECT max(written_at) FROM store))) - epoch_us(ts))
                 / 3600e6)::BIGINT AS waited
    FROM journeys
),
steps AS (
    SELECT s.publisher AS publisher_id, s.waited AS hours_later, count(*) AS waiting,
           count(*) FILTER (w.has_applied AND w.waited = s.waited) AS applied
    FROM (SELECT DISTINCT publisher, waited FROM waits WHERE has_applied) s
    JOIN waits w ON w.publisher = s.publisher AND w.waited >= s.waited
    GROUP BY ALL
)
SELECT *, 1 - product(1 - applied / waiting) OVER (PARTITION BY publisher_id ORDER BY hours_later)
          AS applied_share
FROM steps
