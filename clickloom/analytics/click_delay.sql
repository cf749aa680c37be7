-- Seconds from impression to click, per placement.
WITH delays AS (
    SELECT coalesce(id6, 'Unknown') AS placement,
           date_diff('microsecond', shown_at, clicked_at) / 1e6 AS delay
    FROM event_rows WHERE is_click = 1
), grouped AS (
    SELECT placement, count(*) AS clicks, count(*) - count(delay) AS untimed,
           count(*) FILTER (delay < 0) AS negative,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS sorted
    FROM delays GROUP BY placement
)
SELECT * EXCLUDE (sorted), sorted[(50 * len(sorted) + 99) // 100] AS p50_seconds,
       sorted[(90 * len(sorted) + 99) // 100] AS p90_seconds,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_seconds,
       len([d FOR d IN sorted IF d <= 3600]) / len(sorted) AS share_within_hour
FROM grouped
