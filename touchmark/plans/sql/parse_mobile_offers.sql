SELECT gold_customer_id, parsed_time AS creation_dt, parsed_id AS offer_id, product_cd, campaign_cd,
       raw_time IS NOT NULL AND parsed_time IS NULL AS bad_time,
       raw_id IS NOT NULL AND parsed_id IS NULL AS bad_offer_id
FROM (
    SELECT gold_customer_id, product_cd, campaign_cd,
           trim(creation_dt, ' ') AS raw_time,
           trim(offer_id, ' ') AS raw_id,
           CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                     AND NOT starts_with(raw_time, '0000')
                THEN TRY_CAST(raw_time AS TIMESTAMP) END AS parsed_time,
           CASE WHEN regexp_full_match(raw_id, '[+-]?\d+(\.\d+)?')
                THEN CAST(TRY_CAST(TRY_CAST(raw_id AS DECIMAL(38, 0)) AS DECIMAL(18, 0)) AS BIGINT) END AS parsed_id
    FROM mobile_offers
)
