-- The catalog with keys and discounts read.
SELECT read_key(id3) AS id3, read_number(f376) AS f376, id10, edited_us
FROM offer_metadata
