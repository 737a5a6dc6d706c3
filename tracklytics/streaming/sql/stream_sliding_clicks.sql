WITH windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * unnest(range(4)))
        AS window_start
    FROM sent WHERE custom_track = 'click'
)
SELECT coalesce(campaign_id, '0') AS campaign_id, window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS clicks, coalesce(sum(amount), 0) AS spend
FROM windows GROUP BY ALL
