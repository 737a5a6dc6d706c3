WITH frequencies AS (
    SELECT column_name, content, count(*) AS frequency
    FROM (SELECT * EXCLUDE (event_date, ts, written_at) FROM tracking_store)
         UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), text_columns AS (
    SELECT column_name FROM (DESCRIBE tracking_store) WHERE column_type = 'VARCHAR'
)
SELECT column_name, coalesce(sum(frequency) FILTER (content IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(frequency) FILTER (content = ''), 0)::BIGINT AS empty_count,
       coalesce(sum(frequency) FILTER (content LIKE ' %' OR content LIKE '% '), 0)::BIGINT
           AS padded_count,
       count(content) AS distinct_values, max(length(content))::INTEGER AS max_length,
       first(content ORDER BY frequency DESC, content) FILTER (content IS NOT NULL) AS top_value,
       coalesce(max(frequency) FILTER (content IS NOT NULL), 0) AS top_count
FROM text_columns LEFT JOIN frequencies USING (column_name) GROUP BY column_name
