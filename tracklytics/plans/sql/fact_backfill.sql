SELECT h.*, company_id, TIMESTAMP '2025-04-08' AS updated_at, 'Cassandra' AS sources
FROM store_hours h LEFT JOIN owners USING (job_id)
WHERE dates BETWEEN '2025-03-03' AND '2025-03-30'
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM facts
WHERE (dates BETWEEN '2025-03-03' AND '2025-03-30' AND sources = 'Cassandra') IS NOT TRUE
