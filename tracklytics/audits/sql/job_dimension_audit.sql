WITH listed AS (
    SELECT job_id, count(*) AS listings, count(DISTINCT company_id) AS companies,
           count(DISTINCT [group_id, campaign_id, company_id]) AS distinct_listings
    FROM job_table WHERE job_id IS NOT NULL GROUP BY job_id
), traffic AS (
    SELECT job_id, count(*) AS event_count, count(*) FILTER (NOT EXISTS (
               FROM job_table j
               WHERE j.job_id = s.job_id AND coalesce(j.campaign_id, '0') = s.campaign
                 AND coalesce(j.group_id, '0') = s.ad_group)) AS unplaced_events
    FROM store s GROUP BY job_id
)
SELECT job_id, coalesce(listings, 0) AS listings,
       coalesce(distinct_listings, 0) AS distinct_listings,
       coalesce(companies, 0) AS companies, coalesce(event_count, 0) AS event_count,
       coalesce(unplaced_events, 0) AS unplaced_events,
       CASE WHEN listings IS NULL THEN 'unlisted' WHEN companies = 0 THEN 'no_company'
            WHEN companies > 1 THEN 'shared' WHEN event_count IS NULL THEN 'idle'
            ELSE 'ok' END AS status
FROM listed FULL JOIN traffic USING (job_id)
