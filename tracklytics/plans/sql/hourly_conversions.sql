SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, conversion
FROM store_hours WHERE conversion > 0
