WITH compared AS (
    SELECT event_date, stands, s.written_at IS NULL AS absent,
           [t.create_time, t.custom_track, t.bid, t.publisher_id, t.campaign_id, t.group_id]
           IS NOT DISTINCT FROM
           [s.create_time, s.custom_track, s.bid, s.publisher_id, s.campaign_id, s.group_id] AS same
    FROM sent t LEFT JOIN store s USING (event_date, ts, job_id)
)
SELECT event_date, count(*) AS record_count, count(*) FILTER (stands) AS key_count,
       count(*) FILTER (stands AND absent) AS missing_keys,
       count(*) FILTER (stands AND NOT absent AND same) AS same_keys,
       count(*) FILTER (stands AND NOT absent AND NOT same) AS changed_keys
FROM compared GROUP BY event_date
