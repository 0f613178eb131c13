SELECT gold_customer_id,
       TRY_CAST(trim(creation_dt) AS TIMESTAMP) AS creation_dt,
       CAST(TRY_CAST(offer_id AS DECIMAL(18, 0)) AS BIGINT) AS offer_id,
       product_cd, campaign_cd
FROM mobile_offers
