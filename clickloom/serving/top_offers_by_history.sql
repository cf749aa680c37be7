-- Each customer's three best test candidates by their offer's click rate.
WITH rated AS (
    SELECT split, id1, id2, id3, offer_ctr FROM candidate_rows LEFT JOIN offer_features USING (id3)
), scored AS (
    SELECT id1, id2, id3,
           coalesce(offer_ctr, (SELECT median(offer_ctr) FROM rated WHERE split = 'train'), 0)
               AS predicted_ctr
    FROM rated WHERE split = 'test'
)
SELECT *, row_number() OVER (PARTITION BY id2 ORDER BY predicted_ctr DESC, id1) AS rank
FROM scored
QUALIFY rank <= 3
