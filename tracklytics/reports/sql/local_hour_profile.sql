WITH shifted AS (
    SELECT *, CASE WHEN regexp_full_match(tz, '[+-](0\d|1[0-4])[0-5]\d') THEN
                   ts + to_minutes(
                       if(tz[1] = '-', -1, 1) * (tz[2:3]::INTEGER * 60 + tz[4:5]::INTEGER))
              END AS local_ts
    FROM store WHERE custom_track IN ('click', 'conversion')
)
SELECT publisher AS publisher_id, isodow(local_ts)::INTEGER AS local_weekday,
       hour(local_ts)::INTEGER AS local_hour, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions
FROM shifted GROUP BY ALL
