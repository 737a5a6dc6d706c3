WITH stored AS (
    SELECT * EXCLUDE (dates, hours, publisher, campaign, ad_group, amount) FROM store
)
SELECT event_date, ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev,
       group_id, id, job_id, md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content,
       utm_medium, utm_source, utm_term, v, vp, written_at
FROM stored WHERE written_at >= TIMESTAMP '2025-03-17'
UNION ALL BY NAME
SELECT event_date, ts, create_time, job_id, custom_track, bid, campaign_id, group_id,
       publisher_id, written_at
FROM stored WHERE written_at < TIMESTAMP '2025-03-17'
