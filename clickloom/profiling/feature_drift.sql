-- Population stability index over the training deciles.
WITH numbered AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM feature_cells WHERE split = 'train' AND value IS NOT NULL
), cut AS (
    SELECT feature, list(DISTINCT value) AS cuts FROM numbered
    WHERE list_contains([(k * n + 9) // 10 FOR k IN range(1, 10)], place) GROUP BY feature
), shares AS (
    SELECT feature, coalesce(len(cuts), 0) AS cut_points,
           if(value IS NULL, -1, coalesce(len([c FOR c IN cuts IF c < value]), 0)) AS bin,
           count(*) FILTER (split = 'train') / (SELECT count(*) FROM train_data) AS p,
           count(*) FILTER (split = 'test') / (SELECT count(*) FROM test_data) AS q
    FROM feature_cells LEFT JOIN cut USING (feature)
    GROUP BY feature, cut_points, bin
)
SELECT feature, cut_points, sum(if(bin = -1, p, 0)) AS train_null_share,
       sum(if(bin = -1, q, 0)) AS test_null_share,
       sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4)))
           AS psi
FROM shares
GROUP BY feature, cut_points
