SELECT partition_no, record_offset, message IS NOT NULL AS is_object, event_date, ts, ts_text,
       create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id, id, job_id,
       md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source,
       utm_term, v, vp
FROM decoded
