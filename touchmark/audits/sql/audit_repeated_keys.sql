SELECT table_name, key_value, count(*) AS row_cnt, count(DISTINCT content) AS version_cnt
FROM (
    SELECT 'contact_history', contact_id::VARCHAR, to_json(t) FROM contact_history t
    UNION ALL
    SELECT 'client_register', gold_customer_id::VARCHAR, to_json(t) FROM client_register t
    UNION ALL
    SELECT 'personal_offers', offer_id::VARCHAR, to_json(t) FROM personal_offers t
    UNION ALL
    SELECT 'branch_dict', branch_id::VARCHAR, to_json(t) FROM branch_dict t
    UNION ALL
    SELECT 'product_dict', product_cd::VARCHAR, to_json(t) FROM product_dict t
    UNION ALL
    SELECT 'contact_offers', contact_id || '/' || offer_id, to_json(t) FROM contact_offers t
    UNION ALL
    SELECT 'customer_reactions', offer_id || '/' || gold_customer_id, to_json(t) FROM customer_reactions t
) AS keyed(table_name, key_value, content)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
