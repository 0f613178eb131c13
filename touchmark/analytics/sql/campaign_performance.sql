-- uses: product_touches, last_touch_winners
SELECT crm_prod_nm, campaign_nm, channel_cd, touch_cnt, customer_cnt,
       count(w.request_dt) AS request_cnt,
       count(DISTINCT w.customer_id) AS responder_cnt,
       count(w.issue_id) AS issue_cnt,
       coalesce(sum(w.issue_sum), 0)::DECIMAL(35, 2) AS issue_sum,
       responder_cnt / customer_cnt AS response_rate
FROM (
    SELECT crm_prod_nm, campaign_nm, channel_cd, count(*) AS touch_cnt, count(DISTINCT customer_id) AS customer_cnt
    FROM product_touches
    GROUP BY ALL
)
LEFT JOIN last_touch_winners w USING (crm_prod_nm, campaign_nm, channel_cd)
GROUP BY crm_prod_nm, campaign_nm, channel_cd, touch_cnt, customer_cnt
