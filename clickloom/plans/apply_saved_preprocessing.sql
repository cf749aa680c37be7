-- The test rows with fills, codes and flags from the training rows alone.
WITH lists AS (
    SELECT column_name, list(value ORDER BY value) AS entries
    FROM category_vocabulary WHERE train_rows > 0 GROUP BY column_name
), new_rows AS (
    SELECT *, (SELECT map(list(column_name), list(entries)) FROM lists) AS known
    FROM filled_features WHERE split = 'test'
)
SELECT id1, offer_ctr, user_ctr, f376, day_of_week, hour_of_day,
       coalesce(list_position(known['most_freq_category'], most_freq_category) - 1,
                len(known['most_freq_category'])) AS most_freq_category_encoded,
       coalesce(list_position(known['most_freq_industry'], most_freq_industry) - 1,
                len(known['most_freq_industry'])) AS most_freq_industry_encoded,
       coalesce(list_position(known['id10'], id10) - 1, len(known['id10'])) AS id10_encoded,
       [coalesce(p = id6, false)::BIGINT FOR p IN coalesce(known['id6'], [])] AS id6_flags
FROM new_rows
