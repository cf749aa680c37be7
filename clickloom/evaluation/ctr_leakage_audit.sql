-- The AUC of whole-log and of point-in-time click rates.
WITH rates AS (
    SELECT label, unnest(['offer_ctr', 'user_ctr']) AS feature,
           unnest([coalesce(o.offer_ctr, 0), coalesce(u.user_ctr, 0)]) AS whole,
           unnest([coalesce(p.offer_ctr, 0), coalesce(p.user_ctr, 0)]) AS earlier
    FROM train_rows JOIN point_in_time_ctr p USING (id1)
    LEFT JOIN offer_click_stats o USING (id3) LEFT JOIN customer_click_stats u USING (id2)
    WHERE split = 'train' AND shown_at IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY whole)
              + (count(*) OVER (PARTITION BY feature, whole) - 1) / 2 AS whole_rank,
              rank() OVER (PARTITION BY feature ORDER BY earlier)
              + (count(*) OVER (PARTITION BY feature, earlier) - 1) / 2 AS earlier_rank
    FROM rates
)
SELECT feature, count(label) AS row_count,
       (avg(whole_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
           AS auc_whole_log,
       (avg(earlier_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
           AS auc_earlier,
       avg(abs(whole - earlier)) AS mean_abs_gap
FROM (VALUES ('offer_ctr'), ('user_ctr')) features(feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
