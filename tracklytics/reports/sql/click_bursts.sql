WITH loaded AS (
    SELECT *, count(*) OVER (PARTITION BY uid ORDER BY epoch_us(ts)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM visitor_clicks
)
SELECT uid, max(recent) AS peak_clicks, first(ts ORDER BY recent DESC, ts) AS peak_at,
       count(*) FILTER (recent >= 10) AS burst_clicks, count(*) AS clicks,
       count(DISTINCT job_id) AS jobs,
       coalesce(sum(amount), 0) AS spend
FROM loaded GROUP BY uid HAVING peak_clicks >= 10
