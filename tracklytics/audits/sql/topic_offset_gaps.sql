SELECT partition_no, lag(record_offset) OVER in_order + 1 AS first_missing,
       record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
       lag(appended_at) OVER in_order AS before_at, appended_at AS after_at
FROM objects
WINDOW in_order AS (PARTITION BY partition_no ORDER BY record_offset)
QUALIFY missing_count > 0
