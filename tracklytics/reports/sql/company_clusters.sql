WITH RECURSIVE reached(company_id, other) AS (
    SELECT company_id, company_id FROM job_table WHERE company_id IS NOT NULL
    UNION
    SELECT r.company_id, b.company_id
    FROM reached r JOIN links a ON a.company_id = r.other JOIN links b USING (job_id)
), clustered AS (
    SELECT company_id, min(other) AS cluster_id FROM reached GROUP BY company_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT company_id) AS cluster_companies,
           count(DISTINCT job_id) AS cluster_jobs
    FROM clustered JOIN job_table USING (company_id) GROUP BY cluster_id
)
SELECT * FROM clustered JOIN sizes USING (cluster_id)
