WITH hourly AS (
    SELECT publisher AS publisher_id, dates, hours, count(*) AS clicks FROM store_clicks
    GROUP BY ALL
), compared AS (
    SELECT h.*, count(DISTINCT p.dates)::INTEGER AS baseline_days,
           coalesce(sum(p.clicks) FILTER (p.hours = h.hours), 0)::BIGINT AS baseline_clicks
    FROM hourly h JOIN hourly p
      ON p.publisher_id = h.publisher_id AND p.dates BETWEEN h.dates - 7 AND h.dates - 1
    GROUP BY ALL
)
SELECT *, baseline_clicks / baseline_days AS expected_clicks FROM compared
WHERE clicks >= 5 AND baseline_days >= 3 AND clicks * baseline_days > 3 * baseline_clicks
