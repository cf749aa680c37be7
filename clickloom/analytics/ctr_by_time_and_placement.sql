-- The click rate by weekday, hour and placement, with every subtotal.
WITH dated AS (
    SELECT *, isodow(shown_at) - 1 AS day_of_week, hour(shown_at) AS hour_of_day,
           coalesce(id6, 'Unknown') AS placement
    FROM event_rows WHERE shown_at IS NOT NULL
)
SELECT day_of_week, hour_of_day, placement, count(*) AS impressions,
       sum(is_click)::BIGINT AS clicks, count(DISTINCT id2) AS customers, avg(is_click) AS ctr
FROM dated
GROUP BY CUBE (day_of_week, hour_of_day, placement)
HAVING count(*) > 0
