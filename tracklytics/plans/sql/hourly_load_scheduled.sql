-- A run moves the watermark to its own time if it loads anything.
WITH RECURSIVE runs(run_time, mark) AS (
    SELECT TIMESTAMP '2025-03-10 10:35:00', TIMESTAMP '1998-01-01 23:59:59'
    UNION ALL
    SELECT run_time + INTERVAL 7 DAY,
           if(EXISTS (FROM counted WHERE ts > mark AND written_at <= run_time), run_time, mark)
    FROM runs WHERE run_time < TIMESTAMP '2025-03-31'
), loaded AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
           avg(billed) AS bid_set, sum(billed) AS spend_hour, sum(clicked)::BIGINT AS clicks,
           sum(applied)::BIGINT AS conversion, sum(passed)::BIGINT AS qualified_application,
           sum(failed)::BIGINT AS disqualified_application,
           company_id, run_time AS updated_at, 'Cassandra' AS sources
    FROM counted JOIN runs ON ts > mark AND written_at <= run_time LEFT JOIN owners USING (job_id)
    GROUP BY ALL
)
SELECT * FROM loaded
QUALIFY updated_at = max(updated_at) OVER (
    PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id)
