-- The head of each customer's ranking.
SELECT id1, id2, id3, predicted_ctr FROM rank_offers WHERE rank = 1
