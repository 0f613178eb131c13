-- uses: normalize_requests
SELECT *
FROM normalize_requests
WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crm_prod_nm, request_id
    ORDER BY issue_dt DESC NULLS LAST, issue_id DESC NULLS LAST, request_dt DESC NULLS LAST,
             client_id_in_response_table DESC NULLS LAST, product_nm DESC NULLS LAST, start_dt DESC NULLS LAST,
             issue_sum DESC NULLS LAST
) = 1
