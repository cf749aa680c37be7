-- Earlier impressions and clicks of the same offer by the same customer.
WITH paired AS (
    SELECT split, id1, c.shown_at AS t, if(e.shown_at < t, e.shown_at, NULL) AS seen,
           if(clicked_at < t, clicked_at, NULL) AS clicked
    FROM candidate_rows c LEFT JOIN event_rows e USING (id2, id3)
)
SELECT split, id1, if(t IS NULL, NULL, count(seen)) AS prior_impressions,
       if(t IS NULL, NULL, count(*) FILTER (seen >= t - INTERVAL 168 HOUR)) AS impressions_7d,
       if(t IS NULL, NULL, count(clicked)) AS prior_clicks,
       max(seen) AS last_shown, max(clicked) AS last_clicked
FROM paired
GROUP BY split, id1, t
