SELECT event_date, ts, job_id, create_time, custom_track, bid, publisher_id, campaign_id, group_id,
       uid, 'topic' AS origin
FROM sent WHERE stands
UNION ALL
SELECT event_date, ts, job_id, create_time, custom_track, bid, publisher_id, campaign_id, group_id,
       uid, 'store'
FROM store ANTI JOIN sent USING (event_date, ts, job_id)
