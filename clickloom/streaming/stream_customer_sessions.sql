-- A pause of more than thirty minutes starts a new session.
WITH paused AS (
    SELECT *, shown_at > lag(shown_at) OVER (PARTITION BY id2 ORDER BY shown_at)
              + INTERVAL 30 MINUTE AS opens
    FROM event_rows WHERE id2 IS NOT NULL AND shown_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id2 ORDER BY shown_at) AS visit FROM paused
)
SELECT id2, min(shown_at) AS session_start, max(shown_at) AS session_end, count(*) AS impressions,
       sum(is_click)::BIGINT AS clicks, count(DISTINCT id3) AS offers
FROM numbered
GROUP BY id2, visit
