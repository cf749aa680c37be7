-- Confusion counts at every whole percent.
WITH counts AS (
    SELECT threshold_pct,
           count(*) FILTER (label = 1 AND score > threshold_pct / 100) AS tp,
           count(*) FILTER (label = 0 AND score > threshold_pct / 100) AS fp,
           count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn
    FROM (SELECT label, score, unnest(range(101)) AS threshold_pct FROM train_rows)
    GROUP BY threshold_pct
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       row_number() OVER (ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
FROM counts
