-- Each offer's share of the candidates and of the top three places.
WITH counts AS (
    SELECT id3, count(*) AS candidates, count(*) FILTER (rank <= 3) AS slots
    FROM rank_offers WHERE id3 IS NOT NULL GROUP BY id3
)
SELECT *, candidates / sum(candidates) OVER () AS candidate_share,
       slots / nullif(sum(slots) OVER (), 0) AS slot_share,
       slot_share / candidate_share AS amplification
FROM counts
