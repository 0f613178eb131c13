-- uses: parse_mobile_offers, normalize_requests
SELECT customer_id, max(moment) AS last_active
FROM (
    SELECT customer_id, contact_dttm FROM contact_history
    UNION ALL SELECT customer_id, contact_dt FROM batch_contacts
    UNION ALL SELECT gold_customer_id, creation_dt FROM parse_mobile_offers
    UNION ALL SELECT client_id_in_response_table, request_dt FROM normalize_requests
    UNION ALL SELECT client_id_in_response_table, issue_dt FROM normalize_requests
) AS activity(customer_id, moment)
WHERE customer_id IS NOT NULL AND moment IS NOT NULL
GROUP BY customer_id
