-- Daily and trailing seven-day popularity per offer.
WITH daily AS (
    SELECT id3, shown_at::DATE AS day, count(*) AS impressions, sum(is_click)::BIGINT AS clicks
    FROM event_rows WHERE id3 IS NOT NULL AND shown_at IS NOT NULL GROUP BY ALL
), weekly AS (
    SELECT d.*, sum(p.impressions)::BIGINT AS impressions_7d, sum(p.clicks)::BIGINT AS clicks_7d
    FROM daily d JOIN daily p ON p.id3 = d.id3 AND p.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
)
SELECT *, clicks_7d / impressions_7d AS ctr_7d,
       rank() OVER (PARTITION BY day ORDER BY impressions_7d DESC) AS popularity_rank
FROM weekly
