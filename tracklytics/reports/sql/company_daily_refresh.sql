WITH upserted AS (
    FROM (FROM facts UNION ALL BY NAME FROM staged)
    QUALIFY stage_id IS NOT DISTINCT FROM max(stage_id) OVER (
        PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources)
),
totals AS (
    SELECT company_id, dates, count(DISTINCT job_id) AS jobs,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(conversion), 0)::BIGINT AS conversions,
           coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
           coalesce(sum(disqualified_application), 0)::BIGINT AS disqualified,
           coalesce(sum(spend_hour), 0) AS spend,
           sum(bid_set * clicks) / nullif(sum(clicks) FILTER (bid_set IS NOT NULL), 0) AS avg_bid
    FROM upserted WHERE company_id IS NOT NULL AND dates IS NOT NULL GROUP BY ALL
)
SELECT *, spend / nullif(clicks, 0) AS cost_per_click,
       spend / nullif(conversions, 0) AS cost_per_conversion,
       qualified / nullif(qualified + disqualified, 0) AS qualified_rate
FROM totals
