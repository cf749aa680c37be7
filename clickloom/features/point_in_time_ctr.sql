-- Click rates from the impressions and clicks strictly before each candidate.
WITH moments AS (
    SELECT id2, id3, shown_at AS t, 1 AS shown, 0 AS clicked FROM event_rows WHERE t IS NOT NULL
    UNION ALL
    SELECT id2, id3, clicked_at AS t, 0, 1 FROM event_rows WHERE t IS NOT NULL
), offers AS (
    SELECT DISTINCT id3, t, sum(shown) OVER w AS shown, sum(clicked) OVER w AS clicked
    FROM moments WINDOW w AS (PARTITION BY id3 ORDER BY t)
), customers AS (
    SELECT DISTINCT id2, t, sum(shown) OVER w AS shown, sum(clicked) OVER w AS clicked
    FROM moments WINDOW w AS (PARTITION BY id2 ORDER BY t)
)
SELECT split, id1,
       if(shown_at IS NULL, NULL, coalesce(o.shown, 0))::BIGINT AS offer_impressions,
       if(shown_at IS NULL, NULL, coalesce(o.clicked, 0))::BIGINT AS offer_clicks,
       offer_clicks / nullif(offer_impressions, 0) AS offer_ctr,
       if(shown_at IS NULL, NULL, coalesce(u.shown, 0))::BIGINT AS user_impressions,
       if(shown_at IS NULL, NULL, coalesce(u.clicked, 0))::BIGINT AS user_clicks,
       user_clicks / nullif(user_impressions, 0) AS user_ctr
FROM candidate_rows c
ASOF LEFT JOIN offers o ON c.id3 = o.id3 AND c.shown_at > o.t
ASOF LEFT JOIN customers u ON c.id2 = u.id2 AND c.shown_at > u.t
