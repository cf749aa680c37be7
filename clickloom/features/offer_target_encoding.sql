-- The offer's smoothed mean label, leaving out a train row's own customer.
WITH counted AS (
    SELECT c.split, c.id1, c.id2, c.id3, count(t.id1) AS evidence_rows,
           coalesce(sum(t.label), 0)::BIGINT AS evidence_clicks
    FROM candidate_rows c
    LEFT JOIN train_rows t
        ON t.id3 = c.id3 AND t.id2 IS DISTINCT FROM if(c.split = 'train', c.id2, NULL)
    GROUP BY ALL
), own AS (
    SELECT 'train' AS split, id2, count(*) AS n, sum(label) AS clicks FROM train_rows GROUP BY ALL
)
SELECT split, id1, id3, evidence_rows, evidence_clicks,
       (evidence_clicks + 20 * coalesce(
            ((SELECT sum(label) FROM train_rows) - coalesce(clicks, 0))
            / nullif((SELECT count(*) FROM train_rows) - coalesce(n, 0), 0), 0)
       ) / (evidence_rows + 20) AS encoded
FROM counted LEFT JOIN own USING (split, id2)
