-- Score statistics before and after the template.
WITH staged AS (
    SELECT 'scored' AS stage, id1, score FROM test_rows
    UNION ALL
    SELECT 'submitted', * FROM build_submission
)
SELECT stage, count(id1) AS row_count, count(DISTINCT id1) AS unique_ids, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, median(score) AS median_score,
       stddev_pop(score) AS std_score
FROM (VALUES ('scored'), ('submitted')) stages(stage) LEFT JOIN staged USING (stage)
GROUP BY stage
