SELECT h.*, company_id, TIMESTAMP '2025-04-08' AS updated_at, 'Cassandra' AS sources
FROM store_hours h LEFT JOIN owners USING (job_id)
