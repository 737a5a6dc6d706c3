SELECT partition_no, record_offset, appended_at, reason, payload FROM decoded
WHERE reason IS NOT NULL
