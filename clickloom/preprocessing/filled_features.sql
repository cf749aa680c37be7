-- The engineered features after filling, with each candidate's placement.
WITH fills AS (
    SELECT map(list(column_name), list(fill_value)) AS fill FROM fit_fill_values
)
SELECT f.* REPLACE (
           coalesce(trans_count, 0) AS trans_count,
           coalesce(trans_amount_sum, 0) AS trans_amount_sum,
           coalesce(trans_amount_mean, 0) AS trans_amount_mean,
           coalesce(days_since_last_trans, 0) AS days_since_last_trans,
           coalesce(offer_impressions, 0) AS offer_impressions,
           coalesce(offer_clicks, 0) AS offer_clicks,
           coalesce(offer_ctr, fill['offer_ctr']) AS offer_ctr,
           coalesce(user_ctr, fill['user_ctr']) AS user_ctr,
           coalesce(f376, fill['f376']) AS f376,
           coalesce(day_of_week, fill['day_of_week']::BIGINT) AS day_of_week,
           coalesce(hour_of_day, fill['hour_of_day']::BIGINT) AS hour_of_day,
           coalesce(most_freq_category, 'Unknown') AS most_freq_category,
           coalesce(most_freq_industry, 'Unknown') AS most_freq_industry,
           coalesce(id10, 'Unknown') AS id10
       ), id6
FROM build_features f
JOIN (SELECT split, id1, id6, (SELECT fill FROM fills) AS fill FROM candidate_rows)
    USING (split, id1)
