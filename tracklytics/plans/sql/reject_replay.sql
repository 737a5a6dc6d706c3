WITH faulty AS (
    SELECT * EXCLUDE (ts),
           CASE WHEN regexp_full_match(
                    create_time, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}'
                )
                THEN TIMESTAMP '1582-10-15' + to_microseconds(
                    ('0x' || create_time[16:18] || create_time[10:13] || create_time[1:8])::BIGINT
                    // 10000000 * 1000000) END AS ts
    FROM decoded WHERE reason = 'bad_ts' AND job_id IS NOT NULL
)
SELECT partition_no, record_offset, ts IS NOT NULL AS recovered, ts::DATE AS event_date, ts,
       ts_text, job_id, create_time, custom_track
FROM faulty
