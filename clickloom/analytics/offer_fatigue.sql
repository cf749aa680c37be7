-- The click rate by how often the customer has seen the offer.
WITH numbered AS (
    SELECT is_click, row_number() OVER (PARTITION BY id2, id3 ORDER BY impression_time) AS exposure
    FROM ingest_event_log
)
SELECT exposure, count(*) AS impressions, sum(is_click)::BIGINT AS clicks, avg(is_click) AS ctr
FROM numbered
GROUP BY exposure
