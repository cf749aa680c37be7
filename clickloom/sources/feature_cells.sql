-- One row per candidate and raw feature, with the raw text and the number that it reads as.
WITH wide AS (
    SELECT 'train' AS split, id1, COLUMNS('^f\d+$')::VARCHAR FROM train_data
    UNION ALL
    SELECT 'test', id1, COLUMNS('^f\d+$')::VARCHAR FROM test_data
)
SELECT split, id1, feature, raw, read_number(raw) AS value
FROM wide UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^f\d+$')))
