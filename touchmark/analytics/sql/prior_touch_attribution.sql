-- uses: last_touch_winners, product_touches
SELECT w.crm_prod_nm, w.request_id, w.customer_id, w.request_dt, w.issue_sum, w.contact_id, w.offer_id,
       t.contact_id AS strict_contact_id, t.offer_id AS strict_offer_id,
       CASE WHEN t.contact_id IS NULL THEN 'lost'
            WHEN t.contact_id = w.contact_id AND t.offer_id = w.offer_id THEN 'same'
            ELSE 'moved' END AS outcome
FROM last_touch_winners w
LEFT JOIN (FROM product_touches WHERE NOT is_control AND NOT is_failed) t
    ON t.crm_prod_nm = w.crm_prod_nm AND t.customer_id = w.customer_id
    AND t.contact_dttm <= w.request_dt AND w.request_dt < t.window_end
QUALIFY row_number() OVER (
    PARTITION BY w.crm_prod_nm, w.request_id ORDER BY t.contact_dttm DESC, t.contact_id DESC, t.offer_id DESC
) = 1
