WITH sides AS (
    SELECT *, [coalesce(clicks, 0), coalesce(conversion, 0), coalesce(qualified_application, 0),
               coalesce(disqualified_application, 0)] AS counts
    FROM (FROM store_hours UNION ALL BY NAME FROM facts WHERE sources = 'Cassandra')
), compared AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
           first(counts) FILTER (id IS NULL) AS seen,
           first(counts ORDER BY updated_at DESC NULLS LAST, id DESC) FILTER (id IS NOT NULL)
               AS kept
    FROM sides GROUP BY ALL
)
SELECT * EXCLUDE (seen, kept),
       CASE WHEN kept IS NULL THEN 'missing_fact' WHEN seen IS NULL THEN 'missing_events'
            WHEN seen = kept THEN 'match' ELSE 'differs' END AS status,
       coalesce(seen[1], 0) AS event_clicks, coalesce(kept[1], 0) AS fact_clicks,
       coalesce(list_sum(seen), 0)::BIGINT AS event_total,
       coalesce(list_sum(kept), 0)::BIGINT AS fact_total
FROM compared
