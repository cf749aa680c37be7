-- Each dated candidate's first click within a day.
SELECT id1, t.shown_at AS impression_time, min(clicked_at) AS click_time,
       (click_time IS NOT NULL)::BIGINT AS label
FROM train_rows t
LEFT JOIN event_rows e ON e.id2 = t.id2 AND e.id3 = t.id3
    AND clicked_at BETWEEN t.shown_at AND t.shown_at + INTERVAL 24 HOUR
WHERE t.id3 IS NOT NULL AND t.shown_at IS NOT NULL
GROUP BY id1, t.shown_at
