WITH copies AS (
    SELECT *, lower(create_time) AS event_id,
           custom_track = 'click' AND row_number() OVER (PARTITION BY lower(create_time)
               ORDER BY written_at DESC, event_date DESC, ts DESC, job_id DESC) > 1 AS is_extra
    FROM store WHERE create_time <> ''
)
SELECT event_id, count(*) AS copies, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (is_extra) AS extra_clicks,
       coalesce(sum(amount) FILTER (is_extra), 0) AS extra_spend
FROM copies GROUP BY ALL HAVING count(*) > 1
