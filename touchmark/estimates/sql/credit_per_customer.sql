-- The values that bootstrap_amount_intervals resamples.
-- uses: product_touches, last_touch_winners
SELECT crm_prod_nm, channel_cd, customer_id, coalesce(sum(issue_sum), 0)::DOUBLE AS amount
FROM (SELECT DISTINCT crm_prod_nm, channel_cd, customer_id FROM product_touches)
LEFT JOIN last_touch_winners USING (crm_prod_nm, channel_cd, customer_id)
GROUP BY ALL
