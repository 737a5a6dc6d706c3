WITH judged AS (
    SELECT *, ts <= time_bucket(INTERVAL 5 MINUTE, written_at - INTERVAL 1 MICROSECOND) AS lost
    FROM store WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
SELECT dates, publisher AS publisher_id, count(*) AS event_count,
       count(*) FILTER (lost) AS lost_events,
       count(*) FILTER (lost AND custom_track = 'click') AS lost_clicks,
       coalesce(sum(amount) FILTER (lost AND custom_track = 'click'), 0) AS lost_spend,
       floor(max(epoch_us(written_at) - epoch_us(ts)) / 1e6)::BIGINT AS max_delay_seconds
FROM judged GROUP BY ALL
