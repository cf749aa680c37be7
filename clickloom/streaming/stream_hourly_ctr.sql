-- The click rate per hour and placement, without redeliveries.
SELECT date_trunc('hour', read_time(id4)) AS hour_start, coalesce(id6, 'Unknown') AS placement,
       count(*) AS impressions, count(id7) AS clicks, count(id7) / count(*) AS ctr
FROM (SELECT DISTINCT id2, id3, id4, id6, id7 FROM add_event)
WHERE hour_start IS NOT NULL
GROUP BY ALL
