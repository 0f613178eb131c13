-- uses: request_status
SELECT * EXCLUDE (client_id_in_response_table), client_id_in_response_table AS customer_id FROM request_status
