WITH changes AS (
    SELECT *, amount IS DISTINCT FROM
              lag(amount) OVER (PARTITION BY job_id, publisher ORDER BY ts, event_date) AS changed
    FROM store_clicks WHERE amount IS NOT NULL
), periods AS (
    SELECT job_id, publisher AS publisher_id, period_no, amount AS bid, min(ts) AS valid_from,
           count(*) AS clicks
    FROM (SELECT *, count(*) FILTER (changed)
                    OVER (PARTITION BY job_id, publisher ORDER BY ts, event_date) AS period_no
          FROM changes)
    GROUP BY ALL
)
SELECT job_id, publisher_id, period_no, bid, lag(bid) OVER in_order AS previous_bid, valid_from,
       lead(valid_from) OVER in_order AS valid_to, clicks
FROM periods WINDOW in_order AS (PARTITION BY job_id, publisher_id ORDER BY period_no)
