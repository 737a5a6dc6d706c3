WITH judged AS (
    SELECT *, coalesce(uid IS NOT NULL AND ts - INTERVAL 60 SECOND
                       <= lag(ts) OVER (PARTITION BY uid, job_id ORDER BY ts, event_date), false)
                           AS repeated
    FROM store_clicks
)
SELECT dates, campaign AS campaign_id, publisher AS publisher_id, count(*) AS clicks,
       count(*) FILTER (repeated) AS repeat_clicks,
       coalesce(sum(amount) FILTER (repeated), 0) AS repeat_spend,
       coalesce(sum(amount) FILTER (NOT repeated), 0) AS billable_spend
FROM judged GROUP BY ALL
