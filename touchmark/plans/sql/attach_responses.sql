-- uses: counted_touches, last_touch_winners
SELECT t.channel_cd, t.campaign_nm, t.customer_id, t.contact_id, t.offer_id, t.contact_dttm,
       w.customer_id AS client_id_in_response_table, w.product_nm, w.request_id, w.request_dt, w.issue_id,
       w.issue_dt, w.start_dt, w.issue_sum, t.copies, t.crm_prod_nm
FROM counted_touches t
LEFT JOIN last_touch_winners w
    ON w.crm_prod_nm = t.crm_prod_nm AND w.contact_id = t.contact_id
    AND (w.offer_id = t.offer_id OR (t.channel_cd = 'mob_app' AND w.customer_id = t.customer_id))
