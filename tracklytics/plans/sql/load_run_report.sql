WITH fresh AS (SELECT * FROM counted, load_watermark WHERE ts > mark),
hourly AS (
    SELECT (SELECT count(*) FROM job_table j WHERE j.job_id = g.job_id) AS listings
    FROM (SELECT DISTINCT job_id, dates, hours, publisher_id, campaign_id, group_id FROM fresh) g
),
arrived AS (SELECT count(*) AS new_events FROM store, load_watermark WHERE ts > mark)
SELECT strftime(mark, '%Y-%m-%d %H:%M:%S') AS watermark, new_events > 0 AS has_new_data, new_events,
       new_events - (SELECT count(*) FROM fresh) AS ignored_events,
       (SELECT count(*) FROM hourly) AS hourly_groups,
       (SELECT coalesce(sum(greatest(listings, 1)), 0)::BIGINT FROM hourly) AS output_rows,
       (SELECT count(*) FROM hourly WHERE listings = 0) AS unlisted_groups
FROM load_watermark, arrived
