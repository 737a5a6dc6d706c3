WITH listed AS (
    SELECT DISTINCT job_id, coalesce(campaign_id, '0') AS campaign_id,
           coalesce(group_id, '0') AS group_id, company_id
    FROM job_table WHERE company_id IS NOT NULL
)
SELECT h.*, company_id, count(company_id) OVER (
           PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id) AS companies
FROM store_hours h LEFT JOIN listed USING (job_id, campaign_id, group_id)
