WITH steps AS (
    SELECT *, custom_track = 'conversion' AS is_application,
           EXISTS (FROM store b WHERE b.uid = s.uid AND b.job_id = s.job_id AND b.ts <= s.ts
                   AND b.custom_track = if(s.custom_track = 'conversion', 'click', 'conversion')
           ) AS has_step_before
    FROM store s WHERE custom_track IN ('conversion', 'qualified', 'unqualified')
)
SELECT publisher AS publisher_id, date_trunc('week', ts)::DATE AS week_start,
       count(*) FILTER (is_application) AS applications,
       count(*) FILTER (is_application AND NOT has_step_before) AS without_click,
       count(*) FILTER (NOT is_application) AS verdicts,
       count(*) FILTER (NOT is_application AND NOT has_step_before) AS without_application
FROM steps GROUP BY ALL
