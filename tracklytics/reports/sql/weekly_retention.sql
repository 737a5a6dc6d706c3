WITH members AS (
    SELECT uid, date_trunc('week', min(ts))::DATE AS cohort_week,
           first(publisher ORDER BY ts, job_id, event_date) AS acquired_by
    FROM visitor_clicks GROUP BY uid
), activity AS (
    SELECT cohort_week, acquired_by AS publisher_id,
           ((dates - cohort_week) // 7)::INTEGER AS weeks_later,
           count(DISTINCT uid) AS active_visitors, cohort_size
    FROM visitor_clicks
    JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_week, acquired_by) AS cohort_size
          FROM members) USING (uid)
    GROUP BY ALL
)
SELECT *, active_visitors / cohort_size AS retention FROM activity
