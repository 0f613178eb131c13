-- uses: distinct_mobile_offers
SELECT m.gold_customer_id AS customer_id, m.creation_dt AS contact_dttm, m.offer_id, m.product_cd, m.campaign_cd,
       b.branch_id, b.branch_nm
FROM distinct_mobile_offers m
LEFT JOIN client_register r USING (gold_customer_id)
LEFT JOIN branch_dict b ON b.branch_id = r.branch_entity_id
