SELECT create_time, ts, job_id, custom_track, bid, publisher_id, campaign_id, group_id
FROM store, load_watermark WHERE ts > mark AND job_id IS NOT NULL
