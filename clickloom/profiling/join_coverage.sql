-- Candidate rows and keys that each lookup finds.
WITH asked AS (
    SELECT split, 'customer_transactions' AS lookup, id2::VARCHAR AS key,
           id2 IN (SELECT id2 FROM transaction_rows) AS found FROM candidate_rows
    UNION ALL
    SELECT split, 'customer_events', id2, id2 IN (SELECT id2 FROM event_rows) FROM candidate_rows
    UNION ALL
    SELECT split, 'offer_events', id3, id3 IN (SELECT id3 FROM event_rows) FROM candidate_rows
    UNION ALL
    SELECT split, 'offer_catalog', id3, id3 IN (SELECT id3 FROM catalog_rows) FROM candidate_rows
    UNION ALL
    SELECT split, 'pair_events', id2 || ':' || id3 AS pair,
           pair IN (SELECT id2 || ':' || id3 FROM event_rows) FROM candidate_rows
)
SELECT split, lookup, count(*) AS row_count, count(*) FILTER (found) AS matched_rows,
       count(DISTINCT key) AS key_count, count(DISTINCT key) FILTER (found) AS matched_keys,
       matched_rows / row_count AS coverage
FROM asked
GROUP BY split, lookup
