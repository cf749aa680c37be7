-- The share of each customer's (click, other) pairs that the click wins.
WITH areas AS (
    SELECT id2, avg((1 + sign(p.score - n.score)) / 2) AS auc
    FROM train_rows p JOIN train_rows n USING (id2) WHERE p.label = 1 AND n.label = 0 GROUP BY id2
)
SELECT id2, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives, auc,
       (SELECT avg(auc) FROM train_rows JOIN areas USING (id2)) AS weighted_auc
FROM train_rows LEFT JOIN areas USING (id2)
GROUP BY id2, auc
