WITH daily AS (
    SELECT job_id, dates, count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions,
           coalesce(sum(amount) FILTER (custom_track = 'click'), 0) AS spend
    FROM store WHERE custom_track IN ('click', 'conversion') GROUP BY ALL
)
SELECT d.job_id, d.dates, d.clicks, d.conversions, sum(w.clicks)::BIGINT AS clicks_7d,
       sum(w.conversions)::BIGINT AS conversions_7d, sum(w.spend) AS spend_7d,
       sum(w.spend) / nullif(sum(w.conversions), 0) AS cost_per_conversion_7d
FROM daily d JOIN daily w ON w.job_id = d.job_id AND w.dates BETWEEN d.dates - 6 AND d.dates
GROUP BY ALL
