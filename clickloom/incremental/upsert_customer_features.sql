-- After the last batch, the features are those of all transactions.
SELECT id2, trans_count, trans_amount_sum, trans_amount_mean, last_trans_time,
       most_freq_category, most_freq_industry
FROM customer_rfm JOIN customer_preferences USING (id2)
