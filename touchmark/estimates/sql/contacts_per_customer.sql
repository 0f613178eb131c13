-- The exact counts behind approx_most_contacted_customers.
SELECT channel_cd, customer_id, count(*) AS row_cnt,
       sum(count(*)) OVER (PARTITION BY channel_cd)::BIGINT AS channel_rows
FROM contact_history
WHERE channel_cd IS NOT NULL AND customer_id IS NOT NULL
GROUP BY channel_cd, customer_id
