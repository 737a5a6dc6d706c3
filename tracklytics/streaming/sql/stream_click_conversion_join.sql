SELECT DISTINCT uid, job_id, c.ts AS click_ts, a.ts AS conversion_ts,
       coalesce(c.publisher_id, '0') AS publisher_id,
       (epoch_us(a.ts) - epoch_us(c.ts)) // 1000000 AS wait_seconds
FROM sent c JOIN sent a USING (uid, job_id)
WHERE c.custom_track = 'click' AND a.custom_track = 'conversion'
  AND a.ts BETWEEN c.ts AND c.ts + INTERVAL 1 HOUR
