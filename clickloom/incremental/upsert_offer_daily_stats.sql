-- Distinct impressions and clicks per offer and day.
SELECT id3, event_date AS day, count(*) AS impressions, sum(is_click)::BIGINT AS clicks,
       avg(is_click) AS ctr
FROM ingest_event_log
GROUP BY ALL
