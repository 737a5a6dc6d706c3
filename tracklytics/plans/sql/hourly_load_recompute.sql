WITH touched AS (
    SELECT dates, hours FROM store
    WHERE coalesce(written_at > (SELECT max(updated_at) FROM facts), true)
)
SELECT h.*, company_id, TIMESTAMP '2025-04-08' AS updated_at, 'Cassandra' AS sources
FROM store_hours h SEMI JOIN touched USING (dates, hours) LEFT JOIN owners USING (job_id)
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM facts f
WHERE NOT EXISTS (
    FROM touched t WHERE t.dates = f.dates AND t.hours = f.hours AND sources = 'Cassandra')
