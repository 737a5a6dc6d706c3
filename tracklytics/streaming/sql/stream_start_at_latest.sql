SELECT partition_no, count(*) FILTER (NOT taken) AS skipped, count(*) FILTER (taken) AS consumed,
       count(*) FILTER (taken AND reason IS NULL) AS valid_count,
       min(record_offset) FILTER (taken) AS first_offset,
       max(record_offset) FILTER (taken) AS last_offset
FROM (SELECT *, appended_at >= TIMESTAMP '2025-04-01' AS taken FROM decoded) GROUP BY partition_no
