SELECT *, count(*) OVER same_key AS copies FROM facts
WINDOW same_key AS (
    PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources)
QUALIFY row_number() OVER (same_key ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
