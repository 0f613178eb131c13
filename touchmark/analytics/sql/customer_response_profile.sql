-- uses: product_touches, current_requests, last_touch_winners
SELECT customer_id, coalesce(touches, 0) AS touch_cnt, last_touch_dttm, coalesce(requests, 0) AS request_cnt,
       coalesce(products, 0) AS product_cnt, last_request_dt, coalesce(amount, 0)::DECIMAL(35, 2) AS issue_sum,
       coalesce(credits, 0) AS credited_cnt, rank() OVER (ORDER BY coalesce(amount, 0) DESC) AS value_rank
FROM (SELECT DISTINCT gold_customer_id AS customer_id FROM client_register WHERE gold_customer_id IS NOT NULL)
LEFT JOIN (
    SELECT customer_id, count(*) AS touches, max(contact_dttm) AS last_touch_dttm FROM product_touches GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS requests, count(DISTINCT crm_prod_nm) AS products,
           max(request_dt) AS last_request_dt, sum(issue_sum) AS amount
    FROM current_requests
    GROUP BY ALL
) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS credits FROM last_touch_winners GROUP BY ALL) USING (customer_id)
