-- The click rate inside and outside customers' favourite industry.
SELECT coalesce(id10, 'Unknown') AS industry,
       count(*) FILTER (industry_match = 1) AS matched_rows,
       count(*) FILTER (industry_match = 1 AND label = 1) AS matched_clicks,
       count(*) FILTER (industry_match = 0) AS other_rows,
       count(*) FILTER (industry_match = 0 AND label = 1) AS other_clicks,
       matched_clicks / nullif(matched_rows, 0) AS matched_ctr,
       other_clicks / nullif(other_rows, 0) AS other_ctr, matched_ctr / nullif(other_ctr, 0) AS lift
FROM build_features JOIN train_rows USING (id1)
WHERE split = 'train'
GROUP BY industry
