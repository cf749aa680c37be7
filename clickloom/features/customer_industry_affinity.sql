-- Spending and clicks per customer and industry.
WITH bought AS (
    SELECT id2, industry, count(*) AS n, sum(amount) AS spend FROM transaction_rows
    WHERE id2 IS NOT NULL AND industry IS NOT NULL GROUP BY ALL
), seen AS (
    SELECT id2, id10 AS industry, count(*) AS shown, sum(is_click)::BIGINT AS clicks
    FROM event_rows JOIN (SELECT DISTINCT id3, id10 FROM catalog_rows) USING (id3)
    WHERE id2 IS NOT NULL AND id10 IS NOT NULL GROUP BY ALL
)
SELECT id2, industry, coalesce(n, 0) AS trans_rows, coalesce(spend, 0) AS spend,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY id2) AS trans_share,
       coalesce(shown, 0) AS shown, coalesce(clicks, 0) AS clicks, seen.clicks / seen.shown AS ctr
FROM bought FULL JOIN seen USING (id2, industry)
