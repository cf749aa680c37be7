-- The latest edit of each offer.
SELECT *
FROM catalog_rows
WHERE id3 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id3 ORDER BY edited_us DESC NULLS LAST, f376 DESC NULLS LAST, id10 DESC NULLS LAST
) = 1
