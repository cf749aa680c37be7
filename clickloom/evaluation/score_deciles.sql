-- Clicks, lift and gain per tenth of the candidates.
WITH placed AS (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY score DESC, id1) - 1) // count(*) OVER ()
               AS decile
    FROM train_rows
)
SELECT decile, count(*) AS row_count, sum(label)::BIGINT AS clicks, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, avg(label) AS click_rate,
       click_rate / (SELECT nullif(avg(label), 0) FROM train_rows) AS lift,
       sum(clicks) OVER (ORDER BY decile) / nullif(sum(clicks) OVER (), 0) AS cumulative_gain
FROM placed
GROUP BY decile
