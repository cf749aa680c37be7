-- Every catalog row with its offer's click measures.
SELECT id3, f376, id10, offer_impressions, offer_clicks, offer_ctr
FROM catalog_rows LEFT JOIN offer_click_stats USING (id3)
