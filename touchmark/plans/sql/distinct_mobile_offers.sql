-- uses: parse_mobile_offers
SELECT DISTINCT gold_customer_id, creation_dt, offer_id, product_cd, campaign_cd
FROM parse_mobile_offers
WHERE product_cd NOT IN ('Rejected', 'Convert')
