SELECT a.event_date, a.ts, a.job_id, a.uid, count(c.ts) AS candidate_clicks, max(c.ts) AS click_ts,
       last(c.publisher ORDER BY c.ts, c.event_date) AS click_publisher_id,
       last(c.campaign ORDER BY c.ts, c.event_date) AS click_campaign_id
FROM store a LEFT JOIN store_clicks c
  ON c.uid = a.uid AND c.job_id = a.job_id AND c.ts BETWEEN a.ts - INTERVAL 168 HOUR AND a.ts
WHERE a.custom_track = 'conversion' GROUP BY ALL
