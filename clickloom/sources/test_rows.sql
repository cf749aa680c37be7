-- The test candidates with their upstream score.
SELECT id1, id2, read_key(id3) AS id3, id4, read_time(id4) AS shown_at, id6,
       coalesce(read_number(f1), 0) AS score
FROM test_data
