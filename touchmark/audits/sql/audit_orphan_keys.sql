SELECT link, count(found) AS row_cnt, count(found) - count(value) AS null_rows,
       count(value) FILTER (NOT found) AS orphan_rows, count(DISTINCT value) FILTER (NOT found) AS orphan_values
FROM unnest([
    'contact_history.customer_id',
    'mobile_offers.gold_customer_id',
    'batch_contacts.customer_id',
    'client_register.branch_entity_id',
    'contact_offers.contact_id',
    'contact_offers.offer_id',
    'customer_reactions.offer_id',
    'contact_offers.campaign_cd',
    'personal_offers.product_cd'
]) AS links(link)
LEFT JOIN (
    SELECT 'contact_history.customer_id', customer_id::VARCHAR,
           (customer_id IN (SELECT gold_customer_id FROM client_register)) IS TRUE
    FROM contact_history
    UNION ALL
    SELECT 'mobile_offers.gold_customer_id', gold_customer_id::VARCHAR,
           (gold_customer_id IN (SELECT gold_customer_id FROM client_register)) IS TRUE
    FROM mobile_offers
    UNION ALL
    SELECT 'batch_contacts.customer_id', customer_id::VARCHAR,
           (customer_id IN (SELECT gold_customer_id FROM client_register)) IS TRUE
    FROM batch_contacts
    UNION ALL
    SELECT 'client_register.branch_entity_id', branch_entity_id::VARCHAR,
           (branch_entity_id IN (SELECT branch_id FROM branch_dict)) IS TRUE
    FROM client_register
    UNION ALL
    SELECT 'contact_offers.contact_id', contact_id::VARCHAR,
           (contact_id IN (SELECT contact_id FROM contact_history)) IS TRUE
    FROM contact_offers
    UNION ALL
    SELECT 'contact_offers.offer_id', offer_id::VARCHAR,
           (offer_id IN (SELECT offer_id FROM personal_offers)) IS TRUE
    FROM contact_offers
    UNION ALL
    SELECT 'customer_reactions.offer_id', offer_id::VARCHAR,
           (offer_id IN (SELECT offer_id FROM personal_offers)) IS TRUE
    FROM customer_reactions
    UNION ALL
    SELECT 'contact_offers.campaign_cd', campaign_cd::VARCHAR,
           (campaign_cd IN (SELECT campaign_cd FROM campaigns)) IS TRUE
    FROM contact_offers
    UNION ALL
    SELECT 'personal_offers.product_cd', product_cd::VARCHAR,
           (product_cd IN (SELECT product_cd FROM product_dict)) IS TRUE
    FROM personal_offers
) AS uses(link, value, found) USING (link)
GROUP BY link
