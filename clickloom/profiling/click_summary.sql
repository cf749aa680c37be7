-- The overall click rate, with each distinct raw time as one impression.
SELECT count(*) AS row_count, count(DISTINCT id4) AS impressions,
       count(DISTINCT id7) AS click_times, count(id7) AS clicks,
       clicks / nullif(impressions, 0) AS ctr, impressions - clicks AS non_clicks
FROM add_event
