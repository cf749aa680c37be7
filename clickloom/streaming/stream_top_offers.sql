-- Each customer's three best distinct offers.
WITH standing AS (
    SELECT * FROM test_rows WHERE id3 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id2, id3 ORDER BY score DESC, id1) = 1
)
SELECT id2, row_number() OVER (PARTITION BY id2 ORDER BY score DESC, id1) AS rank, id3, id1,
       score AS predicted_ctr
FROM standing
QUALIFY rank <= 3
