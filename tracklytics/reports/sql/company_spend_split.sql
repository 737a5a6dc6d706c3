SELECT company_id, dates, count(*) AS full_clicks, coalesce(sum(amount), 0) AS full_spend,
       sum(1 / coalesce(companies, 1)) AS split_clicks,
       coalesce(sum(amount / coalesce(companies, 1)), 0) AS split_spend
FROM store_clicks
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY job_id) AS companies FROM links) USING (job_id)
GROUP BY ALL
