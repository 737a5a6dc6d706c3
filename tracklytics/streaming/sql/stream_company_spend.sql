SELECT company_id, ts::DATE AS dates, count(*) AS clicks, coalesce(sum(amount), 0) AS spend,
       max(ts) AS last_click_at
FROM (SELECT DISTINCT payload, job_id, ts, amount FROM sent WHERE custom_track = 'click')
LEFT JOIN links USING (job_id) GROUP BY ALL
