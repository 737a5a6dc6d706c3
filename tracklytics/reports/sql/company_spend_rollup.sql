WITH monthly AS (
    SELECT date_trunc('month', dates)::DATE AS month_start, company_id,
           coalesce(campaign_id, '0') AS campaign_id, coalesce(group_id, '0') AS group_id,
           coalesce(job_id, '0') AS job_id, clicks, conversion, spend_hour
    FROM facts WHERE company_id IS NOT NULL AND dates IS NOT NULL
)
SELECT month_start, company_id, (1 + list_count([campaign_id, group_id, job_id]))::INTEGER AS depth,
       campaign_id, group_id, job_id, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(conversion), 0)::BIGINT AS conversions, coalesce(sum(spend_hour), 0) AS spend
FROM monthly GROUP BY month_start, company_id, ROLLUP (campaign_id, group_id, job_id)
