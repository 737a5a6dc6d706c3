-- Views that the SQL definitions share. Timestamps are plain UTC from here on.
WITH
-- Stored events. publisher, campaign and ad_group have '0' for null; amount is the usable bid.
store AS (
    SELECT *, CAST(ts AS DATE) AS dates, CAST(hour(ts) AS INTEGER) AS hours,
           coalesce(publisher_id, '0') AS publisher, coalesce(campaign_id, '0') AS campaign,
           coalesce(group_id, '0') AS ad_group,
           CASE WHEN regexp_full_match(bid, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(bid AS DOUBLE)) THEN TRY_CAST(bid AS DOUBLE) END AS amount
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts,
                            make_timestamp(epoch_us(written_at)) AS written_at)
          FROM tracking_store)
),
store_clicks AS (SELECT * FROM store WHERE custom_track = 'click'),
visitor_clicks AS (SELECT * FROM store_clicks WHERE uid IS NOT NULL),

-- The counted events, each with what it adds to its hour's measures.
counted AS (
    SELECT job_id, dates, hours, publisher AS publisher_id, campaign AS campaign_id,
           ad_group AS group_id, ts, written_at,
           CASE WHEN custom_track = 'click' THEN if(bid IS NULL, 0, amount) END AS billed,
           CASE WHEN custom_track = 'click' THEN 1 END AS clicked,
           CASE WHEN custom_track = 'conversion' THEN 1 END AS applied,
           CASE WHEN custom_track = 'qualified' THEN 1 END AS passed,
           CASE WHEN custom_track = 'unqualified' THEN 1 END AS failed
    FROM store
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
),
store_hours AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
           avg(billed) AS bid_set, sum(billed) AS spend_hour, sum(clicked)::BIGINT AS clicks,
           sum(applied)::BIGINT AS conversion, sum(passed)::BIGINT AS qualified_application,
           sum(failed)::BIGINT AS disqualified_application
    FROM counted GROUP BY ALL
),

owners AS (SELECT DISTINCT job_id, company_id FROM job_table),
links AS (SELECT * FROM owners WHERE job_id IS NOT NULL AND company_id IS NOT NULL),
facts AS (SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM hourly_fact),
staged AS (SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM fact_staging),
load_watermark AS (
    SELECT coalesce(date_trunc('second', max(updated_at)), TIMESTAMP '1998-01-01 23:59:59') AS mark
    FROM facts
),

-- Topic records. message is null unless the payload is a JSON object.
objects AS (
    SELECT partition_no, record_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
           payload,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS message
    FROM (SELECT *, try(decode(payload)) AS body FROM topic_records)
),
message_fields AS (
    SELECT *, json_extract_string(message, 'ts') AS ts_text, unnest(json_transform(message, '{
        "create_time": "VARCHAR", "bid": "VARCHAR", "bn": "VARCHAR", "campaign_id": "VARCHAR",
        "cd": "VARCHAR", "custom_track": "VARCHAR", "de": "VARCHAR", "dl": "VARCHAR",
        "dt": "VARCHAR", "ev": "VARCHAR", "group_id": "VARCHAR", "id": "VARCHAR",
        "job_id": "VARCHAR", "md": "VARCHAR", "publisher_id": "VARCHAR", "rl": "VARCHAR",
        "sr": "VARCHAR", "tz": "VARCHAR", "ua": "VARCHAR", "uid": "VARCHAR",
        "utm_campaign": "VARCHAR", "utm_content": "VARCHAR", "utm_medium": "VARCHAR",
        "utm_source": "VARCHAR", "utm_term": "VARCHAR", "v": "VARCHAR", "vp": "VARCHAR"}'))
    FROM objects
),
timed_messages AS (
    SELECT *, CASE WHEN regexp_full_match(ts_text,
                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
              THEN TRY_CAST(regexp_replace(ts_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                   - coalesce(TRY_CAST(ltrim(regexp_extract(ts_text, '[+-]\d\d:\d\d$'), '+')
                                       || ':00' AS INTERVAL), INTERVAL 0 SECOND) END AS ts
    FROM message_fields
),
decoded AS (
    SELECT *, CASE WHEN ts IS NOT NULL THEN TRY_CAST(left(ts_text, 10) AS DATE) END AS event_date,
           CASE WHEN message IS NULL THEN 'bad_json' WHEN ts IS NULL THEN 'bad_ts'
                WHEN job_id IS NULL THEN 'null_job_id' END AS reason,
           CASE WHEN regexp_full_match(bid, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(bid AS DOUBLE)) THEN TRY_CAST(bid AS DOUBLE) END AS amount
    FROM timed_messages
),
-- The valid records. stands is true for the one that the event store keeps for its key.
sent AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id
                  ORDER BY appended_at DESC, partition_no DESC, record_offset DESC) = 1 AS stands
    FROM decoded WHERE reason IS NULL
),

-- The lines of accepted CSV files, bound by their headers.
csv_fields AS (
    SELECT *, [trim(field, ' ' || chr(9) || chr(13)) FOR field IN string_split(line_text, ',')]
        AS fields
    FROM job_csv_lines
),
csv_listings AS (
    SELECT file_name,
           nullif(nullif(l.fields[list_position(h.fields, 'job_id')], ''), '\N') AS job_id,
           nullif(nullif(l.fields[list_position(h.fields, 'group_id')], ''), '\N') AS group_id,
           nullif(nullif(l.fields[list_position(h.fields, 'campaign_id')], ''), '\N')
               AS campaign_id,
           nullif(nullif(l.fields[list_position(h.fields, 'company_id')], ''), '\N') AS company_id,
           len(l.fields) = 4 AS well_formed
    FROM csv_fields l JOIN csv_fields h USING (file_name)
    WHERE h.line_no = 1
      AND list_sort(h.fields) = ['campaign_id', 'company_id', 'group_id', 'job_id']
      AND l.line_no > 1 AND l.fields <> ['']
)
