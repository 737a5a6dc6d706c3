WITH candidates AS (
    SELECT f.* EXCLUDE (id) REPLACE (coalesce(f.company_id, l.company_id) AS company_id),
           id AS source_id, l.company_id IS NOT NULL AS restated
    FROM facts f LEFT JOIN links l ON l.job_id = CASE WHEN f.company_id IS NULL THEN f.job_id END
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources
    ORDER BY restated, updated_at DESC NULLS LAST, source_id DESC) = 1
