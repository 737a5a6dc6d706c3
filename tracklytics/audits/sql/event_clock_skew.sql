WITH skews AS (
    SELECT tz,
           CASE WHEN regexp_full_match(
                    create_time, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}'
                )
                THEN (epoch_us(ts) - epoch_us(TIMESTAMP '1582-10-15')) // 1000000
                     - ('0x' || create_time[16:18] || create_time[10:13]
                        || create_time[1:8])::BIGINT // 10000000 END AS skew
    FROM store
)
SELECT tz, count(*) AS event_count, count(skew) AS checked, count(*) FILTER (skew > 60) AS ahead,
       count(*) FILTER (skew < -60) AS behind, min(skew) AS min_skew,
       list_sort(list(skew))[(count(skew) + 1) // 2] AS median_skew, max(skew) AS max_skew
FROM skews GROUP BY tz
