WITH cells AS (
    SELECT job_id, publisher, count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions
    FROM store WHERE custom_track IN ('click', 'conversion') GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(other.conversions) / sum(other.clicks) AS rate_elsewhere
    FROM cells own JOIN cells other ON other.job_id = own.job_id
        AND other.publisher <> own.publisher
    GROUP BY ALL HAVING sum(other.clicks) > 0
)
SELECT publisher AS publisher_id, count(*) AS jobs, sum(clicks)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions,
       sum(clicks * rate_elsewhere) AS expected_conversions,
       sum(conversions) / nullif(expected_conversions, 0) AS lift
FROM compared GROUP BY publisher
