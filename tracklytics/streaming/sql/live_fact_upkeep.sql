WITH final AS (
    SELECT ts, job_id, custom_track, bid, amount, publisher_id, campaign_id, group_id
    FROM sent WHERE stands
    UNION ALL
    SELECT ts, job_id, custom_track, bid, amount, publisher_id, campaign_id, group_id
    FROM store ANTI JOIN sent USING (event_date, ts, job_id)
)
SELECT job_id, ts::DATE AS dates, hour(ts)::INTEGER AS hours,
       coalesce(publisher_id, '0') AS publisher_id,
       coalesce(campaign_id, '0') AS campaign_id, coalesce(group_id, '0') AS group_id,
       avg(if(bid IS NULL, 0, amount)) FILTER (custom_track = 'click') AS bid_set,
       sum(if(bid IS NULL, 0, amount)) FILTER (custom_track = 'click') AS spend_hour,
       nullif(count(*) FILTER (custom_track = 'click'), 0) AS clicks,
       nullif(count(*) FILTER (custom_track = 'conversion'), 0) AS conversion,
       nullif(count(*) FILTER (custom_track = 'qualified'), 0) AS qualified_application,
       nullif(count(*) FILTER (custom_track = 'unqualified'), 0) AS disqualified_application,
       company_id, TIMESTAMP '2025-04-08' AS updated_at, 'Cassandra' AS sources
FROM final LEFT JOIN owners USING (job_id)
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL
