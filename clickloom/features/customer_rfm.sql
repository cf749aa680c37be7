-- Recency, frequency and monetary value as of 2024-02-01.
SELECT id2, count(spent_at) AS trans_count, coalesce(sum(amount), 0) AS trans_amount_sum,
       avg(amount) AS trans_amount_mean, max(spent_at) AS last_trans_time,
       floor(date_diff('microsecond', max(spent_at), TIMESTAMP '2024-02-01') / 86400e6)::BIGINT
           AS days_since_last_trans
FROM transaction_rows
WHERE id2 IS NOT NULL
GROUP BY id2
