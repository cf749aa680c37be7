-- Pearson correlation of each pair of features over the rows where both are known.
WITH paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM feature_cells a JOIN feature_cells b USING (split, id1)
    WHERE split = 'train' AND a.feature[2:]::INT < b.feature[2:]::INT
)
SELECT feature_a, feature_b, count(x) AS pair_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired
GROUP BY ALL
