-- Each customer's test candidates by falling score.
SELECT id1, id2, id3, score AS predicted_ctr,
       row_number() OVER (PARTITION BY id2 ORDER BY score DESC, id1) AS rank
FROM test_rows
