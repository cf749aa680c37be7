-- Impressions, clicks and click rate per customer.
SELECT id2, count(id4) AS user_impressions, count(id7) AS user_clicks,
       count(id7) / nullif(count(id4), 0) AS user_ctr
FROM add_event
WHERE id2 IS NOT NULL
GROUP BY id2
