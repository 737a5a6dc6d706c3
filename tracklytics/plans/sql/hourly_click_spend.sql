SELECT job_id, dates, hours, publisher AS publisher_id, campaign AS campaign_id,
       ad_group AS group_id,
       count(*) AS clicks, avg(if(bid IS NULL, 0, amount)) AS bid_set,
       sum(if(bid IS NULL, 0, amount)) AS spend_hour,
       count(*) - count(bid) AS null_bids, count(bid) - count(amount) AS bad_bids
FROM store_clicks GROUP BY ALL
