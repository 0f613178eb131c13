-- uses: product_touches, last_touch_winners
WITH homes AS (
    SELECT gold_customer_id AS customer_id, min(branch_id) AS branch_id
    FROM client_register JOIN branch_dict ON branch_entity_id = branch_id
    GROUP BY ALL
), activity AS (
    SELECT crm_prod_nm, customer_id, false AS won, NULL AS issue_sum FROM product_touches
    UNION ALL
    SELECT crm_prod_nm, customer_id, true, issue_sum FROM last_touch_winners
)
SELECT CASE grouping(branch_id, crm_prod_nm)
           WHEN 0 THEN 'branch_product' WHEN 1 THEN 'branch' WHEN 2 THEN 'product' ELSE 'total' END AS level,
       branch_id, crm_prod_nm,
       count(*) FILTER (NOT won) AS touch_cnt,
       count(DISTINCT customer_id) FILTER (NOT won) AS customer_cnt,
       count(*) FILTER (won) AS request_cnt,
       count(DISTINCT customer_id) FILTER (won) AS responder_cnt,
       coalesce(sum(issue_sum), 0)::DECIMAL(35, 2) AS issue_sum
FROM activity LEFT JOIN homes USING (customer_id)
GROUP BY CUBE (branch_id, crm_prod_nm)
HAVING touch_cnt > 0
