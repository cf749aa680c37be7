-- Each raw feature's AUC, from the mean ranks of the clicks.
WITH ranked AS (
    SELECT feature, label, coalesce(value, 0) AS x, rank() OVER (PARTITION BY feature ORDER BY x)
           + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM feature_cells JOIN train_rows USING (id1) WHERE split = 'train'
)
SELECT feature, count(DISTINCT x) AS distinct_values,
       (avg(mean_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
           AS auc,
       greatest(auc, 1 - auc) AS strength
FROM ranked
GROUP BY feature
