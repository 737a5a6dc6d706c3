WITH listings AS (
    SELECT job_id, company_id, false AS is_new FROM job_table
    UNION ALL SELECT job_id, company_id, true FROM csv_listings
)
SELECT job_id, company_id,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'kept' ELSE 'removed' END
           AS change_type,
       count(*) FILTER (NOT is_new) AS old_listings, count(*) FILTER (is_new) AS new_listings
FROM listings WHERE job_id IS NOT NULL AND company_id IS NOT NULL GROUP BY job_id, company_id
