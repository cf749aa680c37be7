-- Quintile scores from the number of customers strictly behind.
WITH scored AS (
    SELECT id2,
           1 + 5 * (rank() OVER (ORDER BY last_trans_time) - 1) // count(*) OVER () AS r_score,
           1 + 5 * (rank() OVER (ORDER BY trans_count) - 1) // count(*) OVER () AS f_score,
           1 + 5 * (rank() OVER (ORDER BY round(trans_amount_sum, 2)) - 1) // count(*) OVER ()
               AS m_score
    FROM customer_rfm WHERE last_trans_time IS NOT NULL
)
SELECT *, concat(r_score, f_score, m_score) AS segment,
       count(*) OVER (PARTITION BY r_score, f_score, m_score) AS segment_size
FROM scored
