-- Impressions, clicks and click rate per offer in the log.
SELECT id3, sum(is_impression)::BIGINT AS offer_impressions, sum(is_click)::BIGINT AS offer_clicks,
       offer_clicks / nullif(offer_impressions, 0) AS offer_ctr, max(shown_at) AS last_shown
FROM event_rows
WHERE id3 IS NOT NULL
GROUP BY id3
