SELECT h.*, j.company_id, count(j.job_id) AS listings
FROM store_hours h LEFT JOIN job_table j ON j.job_id = h.job_id
GROUP BY ALL
