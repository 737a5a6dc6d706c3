WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS visitors
    FROM (SELECT DISTINCT job_id, uid FROM visitor_clicks)
), pairs AS (
    SELECT a.job_id, b.job_id AS similar_job_id, count(*) AS shared_visitors,
           count(*) / (any_value(a.visitors + b.visitors) - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.uid = b.uid AND a.job_id <> b.job_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT job_id, row_number() OVER (
           PARTITION BY job_id ORDER BY jaccard DESC, shared_visitors DESC, similar_job_id
       )::INTEGER AS rank_no, similar_job_id, shared_visitors, jaccard
FROM pairs QUALIFY rank_no <= 5
