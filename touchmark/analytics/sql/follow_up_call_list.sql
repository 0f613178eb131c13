-- uses: product_touches, request_rows
WITH latest AS (
    SELECT *
    FROM product_touches
    WHERE contact_dttm IS NOT NULL AND NOT is_control
    QUALIFY row_number() OVER (
        PARTITION BY crm_prod_nm, customer_id ORDER BY contact_dttm DESC, contact_id DESC, offer_id DESC
    ) = 1
)
SELECT crm_prod_nm, customer_id, contact_id, t.offer_id, contact_dttm,
       if(bool_or(think_resp = 1), 'think', 'delay') AS reaction
FROM latest t JOIN customer_reactions r ON r.offer_id = t.offer_id AND r.gold_customer_id = t.customer_id
WHERE NOT EXISTS (
    SELECT 1
    FROM request_rows q
    WHERE q.crm_prod_nm = t.crm_prod_nm AND q.customer_id = t.customer_id AND q.request_dt >= t.window_start
)
GROUP BY crm_prod_nm, customer_id, contact_id, t.offer_id, contact_dttm
HAVING bool_or(think_resp = 1 OR delay_resp = 1) AND bool_or(agree_resp = 1 OR decline_resp = 1) IS NOT TRUE
