SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, disqualified_application
FROM store_hours WHERE disqualified_application > 0
