-- uses: normalize_requests
SELECT *, concat_ws(
    ',',
    if(request_id IS NULL, 'no_request_id', NULL),
    if(client_id_in_response_table IS NULL, 'no_customer', NULL),
    if(request_dt IS NULL, 'no_request_time', NULL),
    if((issue_id IS NULL)::INT + (issue_dt IS NULL)::INT + (issue_sum IS NULL)::INT IN (1, 2), 'partial_issue', NULL),
    if(issue_dt < request_dt, 'issue_before_request', NULL),
    if(issue_sum < 0, 'negative_amount', NULL)
) AS reasons
FROM normalize_requests
WHERE reasons != ''
