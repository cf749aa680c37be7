-- Spending features from the transactions strictly before each candidate.
SELECT split, id1, if(shown_at IS NULL, NULL, count(spent_at)) AS trans_count,
       if(shown_at IS NULL, NULL, coalesce(sum(amount), 0)) AS trans_amount_sum,
       avg(amount) AS trans_amount_mean,
       date_diff('microsecond', max(spent_at), shown_at) // 86400000000 AS days_since_last_trans
FROM candidate_rows c LEFT JOIN transaction_rows t ON c.id2 = t.id2 AND spent_at < shown_at
GROUP BY split, id1, shown_at
