SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       coalesce(bid_set, 0) AS bid_set, coalesce(spend_hour, 0) AS spend_hour,
       coalesce(clicks, 0) AS clicks, coalesce(conversion, 0) AS conversion,
       coalesce(qualified_application, 0) AS qualified_application,
       coalesce(disqualified_application, 0) AS disqualified_application
FROM store_hours
