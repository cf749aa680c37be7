-- AUC from the mean ranks of the clicks, on all rows and on both sides of the time split.
WITH scoped AS (
    SELECT unnest(['all', fold]) AS scope, score, label FROM train_rows JOIN time_split USING (id1)
), ranked AS (
    SELECT scope, label, rank() OVER (PARTITION BY scope ORDER BY score)
           + (count(*) OVER (PARTITION BY scope, score) - 1) / 2 AS mean_rank
    FROM scoped
)
SELECT scope, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (avg(mean_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (VALUES ('all'), ('train'), ('valid')) scopes(scope) LEFT JOIN ranked USING (scope)
GROUP BY scope
