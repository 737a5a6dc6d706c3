WITH tagged AS (
    SELECT coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS utm_source,
           coalesce(nullif(lower(trim(utm_medium, ' ')), ''), '(none)') AS utm_medium,
           coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS utm_campaign,
           custom_track, uid, amount
    FROM store WHERE custom_track IN ('click', 'conversion')
)
SELECT utm_source, utm_medium, utm_campaign, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       count(DISTINCT uid) AS visitors,
       coalesce(sum(amount) FILTER (custom_track = 'click'), 0) AS spend
FROM tagged GROUP BY CUBE (utm_source, utm_medium, utm_campaign) HAVING count(*) > 0
