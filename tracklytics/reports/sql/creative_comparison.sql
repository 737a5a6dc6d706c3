WITH first_clicks AS (
    SELECT uid, job_id, ts,
           coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS tag,
           coalesce(nullif(lower(trim(utm_content, ' ')), ''), '(none)') AS creative
    FROM visitor_clicks
    QUALIFY row_number() OVER (PARTITION BY uid, tag ORDER BY ts, job_id, event_date) = 1
),
creatives AS (
    SELECT tag, creative, count(*) AS n, count(*) FILTER (applied) AS k
    FROM (SELECT *, EXISTS (
              FROM store a
              WHERE a.custom_track = 'conversion' AND a.uid = c.uid AND a.job_id = c.job_id
                AND a.ts BETWEEN c.ts AND c.ts + INTERVAL 168 HOUR) AS applied
          FROM first_clicks c)
    GROUP BY ALL
),
compared AS (
    SELECT *, k / n AS p, 1.96::DOUBLE AS z,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread,
           sum(n) OVER (PARTITION BY tag) - n AS other_n,
           sum(k) OVER (PARTITION BY tag) - k AS other_k,
           (k + other_k) / (n + other_n) AS pooled
    FROM creatives
)
SELECT tag AS utm_campaign, creative AS utm_content, n AS visitors, k AS applicants, p AS rate,
       if(k = 0, 0, (p + z * z / (2 * n) - spread) / (1 + z * z / n)) AS rate_low,
       (p + z * z / (2 * n) + spread) / (1 + z * z / n) AS rate_high,
       CASE WHEN other_n > 0 AND pooled > 0 AND pooled < 1
            THEN (p - other_k / other_n) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / other_n))
       END AS z_score
FROM compared
