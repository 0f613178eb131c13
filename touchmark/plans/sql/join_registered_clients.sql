-- uses: filter_channels
SELECT c.*, r.branch_entity_id
FROM filter_channels c JOIN client_register r ON r.gold_customer_id = c.customer_id
