-- The impression log with keys and times read.
SELECT id2, read_key(id3) AS id3, id4, id6, read_time(id4) AS shown_at, read_time(id7)
           AS clicked_at,
       (id4 IS NOT NULL)::BIGINT AS is_impression, (id7 IS NOT NULL)::BIGINT AS is_click
FROM add_event
