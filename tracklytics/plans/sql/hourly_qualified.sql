SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, qualified_application
FROM store_hours WHERE qualified_application > 0
