-- The codes of every category and placement that reaches a candidate.
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test')
           AS test_rows
FROM filled_features
    UNPIVOT (value FOR column_name IN (most_freq_category, most_freq_industry, id10, id6))
GROUP BY column_name, value
