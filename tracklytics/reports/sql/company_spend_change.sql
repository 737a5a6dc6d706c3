WITH weekly AS (
    SELECT job_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS clicks,
           coalesce(sum(amount), 0) AS spend
    FROM store_clicks GROUP BY ALL
)
SELECT company_id, week_start,
       coalesce(sum(was.spend), 0) AS previous_spend, coalesce(sum(now.spend), 0) AS spend,
       coalesce(sum(now.spend) FILTER (was.clicks IS NULL), 0) AS started,
       coalesce(-sum(was.spend) FILTER (now.clicks IS NULL), 0) AS stopped,
       coalesce(sum((now.clicks - was.clicks) * was.spend / was.clicks), 0) AS volume,
       coalesce(sum(now.clicks * (now.spend / now.clicks - was.spend / was.clicks)), 0) AS price
FROM weekly now
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly) was
    USING (job_id, week_start)
JOIN links USING (job_id)
WHERE week_start - 7 >= (SELECT min(written_at)::DATE FROM store)
  AND week_start + 6 <= (SELECT max(written_at)::DATE FROM store)
GROUP BY ALL
