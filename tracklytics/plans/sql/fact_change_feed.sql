WITH versions AS (
    SELECT *,
           (job_id, dates, hours, publisher_id, campaign_id, group_id, company_id,
            sources) AS fact_key,
           (bid_set, spend_hour, clicks, conversion, qualified_application,
            disqualified_application) AS measures
    FROM (FROM facts UNION ALL BY NAME FROM staged)
    QUALIFY row_number() OVER (
        PARTITION BY fact_key, id IS NULL ORDER BY coalesce(id, stage_id) DESC) = 1
)
SELECT n.job_id, n.dates, n.hours, n.publisher_id, n.campaign_id, n.group_id, n.company_id,
       n.sources,
       CASE WHEN o.id IS NULL THEN 'insert'
            WHEN o.measures IS NOT DISTINCT FROM n.measures THEN 'unchanged'
            ELSE 'update' END AS change_type,
       o.clicks AS old_clicks, n.clicks AS new_clicks,
       o.spend_hour AS old_spend, n.spend_hour AS new_spend,
       greatest(coalesce(o.clicks, 0) - coalesce(n.clicks, 0), 0) AS lost_clicks,
       coalesce(n.updated_at < o.updated_at, false) AS stale
FROM (FROM versions WHERE id IS NULL) n
LEFT JOIN (FROM versions WHERE id IS NOT NULL) o ON o.fact_key IS NOT DISTINCT FROM n.fact_key
