-- Exact statistics of every raw feature in each split.
SELECT split, feature, count(*) - count(raw) AS null_count,
       count(raw) - count(value) AS unreadable_count, count(value) AS value_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       stddev_samp(value) AS std, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM feature_cells
GROUP BY split, feature
