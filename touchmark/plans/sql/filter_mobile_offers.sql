SELECT gold_customer_id, creation_dt, offer_id, product_cd, campaign_cd
FROM mobile_offers
WHERE product_cd NOT IN ('Rejected', 'Convert')
