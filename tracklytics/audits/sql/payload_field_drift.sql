WITH declared_fields(names) AS (
    SELECT ['create_time', 'bid', 'bn', 'campaign_id', 'cd', 'custom_track', 'de', 'dl', 'dt', 'ev',
            'group_id', 'id', 'job_id', 'md', 'publisher_id', 'rl', 'sr', 'ts', 'tz', 'ua', 'uid',
            'utm_campaign', 'utm_content', 'utm_medium', 'utm_source', 'utm_term', 'v', 'vp']
), fields AS (
    SELECT appended_at::DATE AS dates, message, names,
           unnest(list_distinct(json_keys(message) || names)) AS field_name
    FROM objects, declared_fields WHERE message IS NOT NULL
)
SELECT dates, field_name,
       CASE coalesce(
               json_type(message, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), '')
           WHEN '' THEN 'missing' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
           ELSE 'number' END AS json_type,
       list_contains(names, field_name) AS declared, count(*) AS record_count
FROM fields GROUP BY ALL
