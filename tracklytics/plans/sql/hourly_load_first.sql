SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       avg(billed) AS bid_set, sum(billed) AS spend_hour, sum(clicked)::BIGINT AS clicks,
       sum(applied)::BIGINT AS conversion, sum(passed)::BIGINT AS qualified_application,
       sum(failed)::BIGINT AS disqualified_application,
       company_id, TIMESTAMP '2025-04-08' AS updated_at, 'Cassandra' AS sources
FROM counted LEFT JOIN owners USING (job_id)
WHERE ts > TIMESTAMP '1998-01-01 23:59:59'
GROUP BY ALL
