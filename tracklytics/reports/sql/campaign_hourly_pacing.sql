WITH hourly AS (
    SELECT campaign AS campaign_id, dates, hours, count(ts) AS clicks,
           coalesce(sum(amount), 0) AS spend
    FROM (SELECT DISTINCT campaign, dates, unnest(range(24))::INTEGER AS hours FROM store_clicks)
    LEFT JOIN store_clicks USING (campaign, dates, hours) GROUP BY ALL
)
SELECT *, sum(spend) OVER (PARTITION BY campaign_id, dates ORDER BY hours) AS running_spend,
       running_spend / nullif(sum(spend) OVER (PARTITION BY campaign_id, dates), 0) AS day_share
FROM hourly
