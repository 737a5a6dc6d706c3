SELECT partition_no, record_offset, create_time, ts, job_id, custom_track, bid, publisher_id, uid
FROM sent
QUALIFY create_time IS NULL
     OR row_number() OVER (
            PARTITION BY create_time ORDER BY appended_at, partition_no, record_offset) = 1
