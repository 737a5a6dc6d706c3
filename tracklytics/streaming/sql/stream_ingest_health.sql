SELECT partition_no, time_bucket(INTERVAL 5 MINUTE, appended_at) AS window_start,
       count(*) AS record_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (reason = 'bad_json') AS bad_json,
       count(*) FILTER (reason = 'bad_ts') AS bad_ts,
       count(*) FILTER (reason = 'null_job_id') AS null_job_id,
       count(*) FILTER (reason IS NULL) AS valid_count,
       count(*) FILTER (reason IS NULL AND appended_at > ts + INTERVAL 300 SECOND) AS late_count
FROM decoded GROUP BY ALL
