WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY publisher) AS visitors
    FROM (SELECT DISTINCT publisher, uid FROM visitor_clicks)
), pairs AS (
    SELECT a.publisher AS publisher_a, b.publisher AS publisher_b, a.visitors AS visitors_a,
           b.visitors AS visitors_b, count(*) AS shared_visitors
    FROM audiences a JOIN audiences b ON a.uid = b.uid AND a.publisher < b.publisher GROUP BY ALL
)
SELECT *, shared_visitors / (visitors_a + visitors_b - shared_visitors) AS jaccard FROM pairs
