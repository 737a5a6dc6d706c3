WITH activity AS (
    SELECT *, custom_track = 'click' AS is_click,
           max(ts) FILTER (custom_track = 'conversion') OVER (PARTITION BY job_id)
               AS last_conversion_at
    FROM sent WHERE custom_track IN ('click', 'conversion')
)
SELECT job_id, count(*) FILTER (is_click) AS clicks, count(*) FILTER (NOT is_click) AS conversions,
       last_conversion_at,
       count(*) FILTER (is_click AND coalesce(ts > last_conversion_at, true))
           AS clicks_since_conversion,
       last(amount ORDER BY ts, appended_at, partition_no, record_offset)
           FILTER (is_click AND amount IS NOT NULL) AS current_bid,
       max(ts) FILTER (is_click AND amount IS NOT NULL) AS bid_at
FROM activity GROUP BY ALL
