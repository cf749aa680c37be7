-- Hit rate, mean average precision and NDCG over the customers who clicked.
WITH ranked AS (
    SELECT id2, label, row_number() OVER w AS r, sum(label) OVER w AS clicks_so_far,
           row_number() OVER (PARTITION BY id2 ORDER BY label DESC) AS ideal_r
    FROM train_rows WINDOW w AS (PARTITION BY id2 ORDER BY score DESC, id1)
), per_customer AS (
    SELECT k, max((r <= k)::INT) AS hit,
           sum(if(r <= k, clicks_so_far / r, 0)) / least(count(*), k) AS avg_precision,
           sum(if(r <= k, 1 / log2(r + 1), 0)) / sum(if(ideal_r <= k, 1 / log2(ideal_r + 1), 0))
               AS gain
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS k FROM ranked WHERE label = 1)
    GROUP BY k, id2
)
SELECT k::BIGINT AS k, count(hit) AS customers, avg(hit) AS hit_rate,
       avg(avg_precision) AS mean_avg_precision, avg(gain) AS ndcg
FROM (VALUES (1), (3), (5), (10)) depths(k) LEFT JOIN per_customer USING (k)
GROUP BY k
