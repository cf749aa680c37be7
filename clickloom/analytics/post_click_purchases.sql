-- Clicks followed within a week by a purchase in the offer's industry.
WITH clicked AS (
    SELECT DISTINCT id2, id3, clicked_at FROM event_rows
    WHERE id2 IS NOT NULL AND id3 IS NOT NULL AND clicked_at IS NOT NULL
), followed AS (
    SELECT id3, date_diff('microsecond', clicked_at, min(spent_at)) / 3600e6 AS hours
    FROM clicked c LEFT JOIN catalog_rows USING (id3)
    LEFT JOIN transaction_rows t ON t.id2 = c.id2 AND industry = id10 AND amount > 0
        AND spent_at > clicked_at AND spent_at <= clicked_at + INTERVAL 168 HOUR
    GROUP BY c.id2, id3, clicked_at
)
SELECT id3, count(*) AS clicks, count(hours) AS converted_clicks,
       converted_clicks / clicks AS conversion_rate, avg(hours) AS mean_hours_to_purchase
FROM followed
GROUP BY id3
