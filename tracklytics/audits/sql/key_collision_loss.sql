SELECT event_date, ts, job_id, count(*) AS record_count,
       count(DISTINCT [s.create_time]) AS distinct_events,
       kept.create_time AS kept_create_time, kept.custom_track AS kept_track,
       count(DISTINCT [s.create_time]) FILTER (
           s.custom_track = 'click' AND s.create_time IS DISTINCT FROM kept.create_time)
               AS lost_clicks
FROM sent s JOIN (FROM sent WHERE stands) kept USING (event_date, ts, job_id)
GROUP BY ALL HAVING distinct_events > 1
