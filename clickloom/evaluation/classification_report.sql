-- Precision, recall and F1 at threshold 0.5.
WITH decided AS (
    SELECT label, (score > 0.5)::BIGINT AS predicted FROM train_rows
), classes AS (
    SELECT c::VARCHAR AS line,
           coalesce(avg((label = c)::INT) FILTER (predicted = c), 0) AS "precision",
           coalesce(avg((predicted = c)::INT) FILTER (label = c), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
           count(*) FILTER (label = c) AS support
    FROM (SELECT *, unnest([0, 1]) AS c FROM decided)
    GROUP BY c HAVING bool_or(c IN (label, predicted))
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'accuracy', avg((label = predicted)::INT) AS share, share, share, count(*) FROM decided
