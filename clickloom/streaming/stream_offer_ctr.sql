-- When the stream has caught up, its totals are those of the whole log.
SELECT * FROM offer_click_stats
