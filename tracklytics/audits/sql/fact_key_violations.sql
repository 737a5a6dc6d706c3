SELECT if(id IS NULL, 'fact_staging', 'hourly_fact') AS table_name,
       job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources,
       count(*) AS row_count,
       count(DISTINCT (bid_set, spend_hour, clicks, conversion, qualified_application,
                       disqualified_application)) AS versions,
       min(coalesce(id, stage_id)) AS first_id, max(coalesce(id, stage_id)) AS last_id,
       (job_id || dates || hours || publisher_id || campaign_id || group_id || company_id
        || sources) IS NULL AS has_null_key
FROM (FROM facts UNION ALL BY NAME FROM staged) GROUP BY ALL HAVING count(*) > 1
