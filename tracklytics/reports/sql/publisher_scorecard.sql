WITH weekly AS (
    SELECT publisher AS publisher_id, date_trunc('week', ts)::DATE AS week_start,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions,
           count(*) FILTER (custom_track = 'qualified') AS qualified,
           count(*) FILTER (custom_track = 'unqualified') AS unqualified,
           count(DISTINCT uid) FILTER (custom_track = 'click') AS visitors,
           coalesce(sum(amount) FILTER (custom_track = 'click'), 0) AS spend
    FROM store WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    GROUP BY ALL
)
SELECT *, conversions / nullif(clicks, 0) AS conversion_rate,
       spend / nullif(qualified, 0) AS cost_per_qualified,
       clicks / nullif(sum(clicks) OVER (PARTITION BY week_start), 0) AS click_share,
       coalesce((SELECT clicks FROM weekly p
                 WHERE p.publisher_id = w.publisher_id AND p.week_start = w.week_start - 7), 0)
                     AS previous_clicks
FROM weekly w
