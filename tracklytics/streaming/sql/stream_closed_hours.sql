WITH punctual AS (
    SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS hour_end,
           CASE WHEN custom_track = 'click' THEN if(bid IS NULL, 0, amount) END AS billed
    FROM sent
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND ts <= appended_at + INTERVAL 5 MINUTE
      AND appended_at < date_trunc('hour', ts) + INTERVAL 1 HOUR + INTERVAL 2 HOUR
)
SELECT job_id, CAST(ts AS DATE) AS dates, CAST(hour(ts) AS INTEGER) AS hours,
       coalesce(publisher_id, '0') AS publisher_id, coalesce(campaign_id, '0') AS campaign_id,
       coalesce(group_id, '0') AS group_id, avg(billed) AS bid_set, sum(billed) AS spend_hour,
       nullif(count(*) FILTER (custom_track = 'click'), 0) AS clicks,
       nullif(count(*) FILTER (custom_track = 'conversion'), 0) AS conversion,
       nullif(count(*) FILTER (custom_track = 'qualified'), 0) AS qualified_application,
       nullif(count(*) FILTER (custom_track = 'unqualified'), 0) AS disqualified_application
FROM punctual
WHERE hour_end + INTERVAL 2 HOUR + INTERVAL 5 MINUTE <= (SELECT max(ts) FROM punctual)
GROUP BY ALL
