-- Every load that reads an event: from its write on, for as long as ts is above the watermark.
WITH reads AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, written_at - INTERVAL 1 MICROSECOND)
                           + INTERVAL 5 MINUTE, ts + INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS load
    FROM (SELECT *, row_number() OVER () AS event_no FROM counted)
),
judged AS (
    SELECT *, load = max(load) OVER (
        PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id) AS is_final
    FROM reads
),
loaded AS (
    SELECT event_no, dates, publisher_id, clicked, billed, NOT bool_or(is_final) AS overwritten
    FROM judged GROUP BY ALL
)
SELECT dates, publisher_id, count(*) AS loaded_events,
       count(*) FILTER (overwritten) AS overwritten_events,
       count(clicked) FILTER (overwritten) AS overwritten_clicks,
       coalesce(sum(billed) FILTER (overwritten), 0) AS overwritten_spend
FROM loaded GROUP BY ALL
