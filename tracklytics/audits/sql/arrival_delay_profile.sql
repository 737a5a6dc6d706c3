SELECT publisher AS publisher_id, count(*) AS event_count,
       quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.9) AS p90_seconds,
       quantile_disc(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT publisher, floor((epoch_us(written_at) - epoch_us(ts)) / 1e6)::BIGINT AS delay
      FROM store)
GROUP BY ALL
