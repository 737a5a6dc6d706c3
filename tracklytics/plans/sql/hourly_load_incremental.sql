WITH loaded AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
           avg(billed) AS bid_set, sum(billed) AS spend_hour, sum(clicked)::BIGINT AS clicks,
           sum(applied)::BIGINT AS conversion, sum(passed)::BIGINT AS qualified_application,
           sum(failed)::BIGINT AS disqualified_application,
           company_id, TIMESTAMP '2025-04-08' AS updated_at, 'Cassandra' AS sources
    FROM counted LEFT JOIN owners USING (job_id)
    WHERE ts > (SELECT mark FROM load_watermark)
    GROUP BY ALL
)
SELECT * EXCLUDE (id) FROM (FROM loaded UNION ALL BY NAME FROM facts)
QUALIFY id IS NULL OR NOT bool_or(id IS NULL) OVER (
    PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources)
