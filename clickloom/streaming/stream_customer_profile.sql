-- Spending and click totals of every customer in either table.
WITH clicking AS (
    SELECT id2, sum(is_impression)::BIGINT AS shown, sum(is_click)::BIGINT AS clicks,
           max(clicked_at) AS last_click_time
    FROM event_rows WHERE id2 IS NOT NULL GROUP BY id2
)
SELECT id2, coalesce(trans_count, 0) AS trans_count,
       coalesce(trans_amount_sum, 0) AS trans_amount_sum, last_trans_time,
       coalesce(shown, 0) AS user_impressions, coalesce(clicks, 0) AS user_clicks,
       clicks / nullif(shown, 0) AS user_ctr, last_click_time
FROM customer_rfm FULL JOIN clicking USING (id2)
