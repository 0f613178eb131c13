-- uses: product_touches, last_touch_winners
WITH units AS (
    SELECT t.crm_prod_nm, t.customer_id, t.offer_id,
           CASE WHEN bool_or(agree_resp = 1) THEN 'agree' WHEN bool_or(decline_resp = 1) THEN 'decline'
                WHEN bool_or(think_resp = 1) THEN 'think' WHEN bool_or(delay_resp = 1) THEN 'delay'
                WHEN bool_or(sounded_resp = 1) THEN 'sounded' ELSE 'none' END AS reaction
    FROM product_touches t
    LEFT JOIN customer_reactions r ON r.offer_id = t.offer_id AND r.gold_customer_id = t.customer_id
    GROUP BY t.crm_prod_nm, t.customer_id, t.offer_id
), won AS (
    SELECT crm_prod_nm, customer_id, offer_id, count(issue_id) AS issues, sum(issue_sum) AS amount
    FROM last_touch_winners
    GROUP BY ALL
)
SELECT crm_prod_nm, reaction, count(*) AS offer_cnt, count(issues) AS requested_cnt,
       count(*) FILTER (issues > 0) AS issued_cnt, coalesce(sum(amount), 0)::DECIMAL(35, 2) AS issue_sum
FROM units LEFT JOIN won USING (crm_prod_nm, customer_id, offer_id)
GROUP BY ALL
