-- Whether a clicked event shares the candidate's raw time, or its whole impression key.
SELECT id1,
       EXISTS (FROM event_rows e WHERE is_click = 1 AND e.id4 = t.id4)::BIGINT AS y_by_time,
       EXISTS (
           FROM event_rows e WHERE is_click = 1 AND e.id4 = t.id4 AND e.id2 = t.id2
               AND e.id3 = t.id3
       )::BIGINT AS y_by_impression
FROM train_rows t
