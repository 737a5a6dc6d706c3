WITH addresses AS (
    SELECT *, coalesce(lower(trim(rl, ' ')), '') AS address,
           regexp_extract(address,
               '(?s)^https?://(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(?::\d+)?(?:[/?#].*)?$', 1)
               AS found
    FROM store WHERE custom_track IN ('click', 'conversion')
)
SELECT CASE WHEN address = '' THEN '(direct)' WHEN found = '' THEN '(invalid)' ELSE found END
    AS host,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       count(DISTINCT uid) AS visitors, count(DISTINCT job_id) AS jobs,
       coalesce(sum(amount) FILTER (custom_track = 'click'), 0) AS spend
FROM addresses GROUP BY ALL
