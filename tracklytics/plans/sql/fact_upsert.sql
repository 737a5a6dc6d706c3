SELECT * EXCLUDE (id, stage_id) FROM (FROM facts UNION ALL BY NAME FROM staged)
QUALIFY stage_id IS NOT DISTINCT FROM max(stage_id) OVER (
    PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources)
