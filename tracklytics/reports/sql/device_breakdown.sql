WITH devices AS (
    SELECT *, regexp_extract(lower(trim(sr, ' ')), '^(\d{1,5}) *x *(\d{1,5})$', ['w', 'h']) AS size,
           TRY_CAST(size['w'] AS INTEGER) AS width, TRY_CAST(size['h'] AS INTEGER) AS height
    FROM store WHERE custom_track IN ('click', 'conversion')
)
SELECT coalesce(nullif(regexp_replace(lower(trim(bn, ' ')), ' +[0-9.]+$', ''), ''), '(unknown)')
    AS browser,
       CASE lower(trim(md, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS mobile,
       CASE WHEN (width > 0 AND height > 0) IS NOT TRUE THEN '(unknown)'
            WHEN width < 768 THEN 'small' WHEN width < 1440 THEN 'medium' ELSE 'large' END
                AS screen,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       conversions / nullif(clicks, 0) AS conversion_rate
FROM devices GROUP BY browser, mobile, screen
