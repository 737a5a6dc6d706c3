SELECT publisher_id, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds, ongoing
FROM (SELECT publisher AS publisher_id, written_at AS silent_from,
             lead(written_at) OVER (PARTITION BY publisher ORDER BY written_at) AS next_at,
             coalesce(next_at, max(written_at) OVER ()) AS silent_until, next_at IS NULL AS ongoing
      FROM store)
WHERE silent_until > silent_from + INTERVAL 3 HOUR
