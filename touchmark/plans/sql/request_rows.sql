-- The normalized requests with the customer under the name that touches use.
-- uses: normalize_requests
SELECT * EXCLUDE (client_id_in_response_table), client_id_in_response_table AS customer_id
FROM normalize_requests
