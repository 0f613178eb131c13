-- uses: current_requests, product_touches
WITH explained AS (
    SELECT crm_prod_nm, issue_sum,
           CASE WHEN customer_id IS NULL OR request_dt IS NULL THEN 'incomplete'
                WHEN (customer_id IN (SELECT gold_customer_id FROM client_register)) IS NOT TRUE THEN 'unregistered'
                WHEN bool_or(window_start <= request_dt AND request_dt < window_end) THEN 'covered'
                WHEN bool_or(window_end <= request_dt) THEN 'window_closed'
                WHEN bool_or(window_start > request_dt) THEN 'before_first_touch'
                ELSE 'never_touched' END AS reason
    FROM current_requests LEFT JOIN product_touches USING (crm_prod_nm, customer_id)
    GROUP BY crm_prod_nm, request_id, customer_id, request_dt, issue_sum
)
SELECT crm_prod_nm, reason, count(*) AS request_cnt, coalesce(sum(issue_sum), 0)::DECIMAL(35, 2) AS issue_sum,
       count(*) / sum(count(*)) OVER (PARTITION BY crm_prod_nm) AS share
FROM explained
GROUP BY crm_prod_nm, reason
