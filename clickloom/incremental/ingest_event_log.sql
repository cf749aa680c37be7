-- One row per impression.
SELECT id2, id3, shown_at AS impression_time, shown_at::DATE AS event_date, min(id6) AS placement,
       max(is_click) AS is_click, min(clicked_at) AS click_time, count(*) AS copies
FROM event_rows
WHERE id2 IS NOT NULL AND id3 IS NOT NULL AND shown_at IS NOT NULL
GROUP BY ALL
