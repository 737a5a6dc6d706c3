WITH jobs AS (
    SELECT job_id, count(*) FILTER (custom_track = 'qualified') AS qualified,
           count(*) FILTER (custom_track = 'conversion') AS conversions,
           count(*) FILTER (custom_track = 'click') AS clicks
    FROM store WHERE custom_track IN ('qualified', 'conversion', 'click') GROUP BY job_id
)
SELECT company_id, row_number() OVER (
           PARTITION BY company_id ORDER BY qualified DESC, conversions DESC, clicks DESC, job_id
       )::INTEGER AS rank_no, jobs.*
FROM jobs JOIN links USING (job_id) QUALIFY rank_no <= 5
