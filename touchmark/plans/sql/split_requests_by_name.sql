-- uses: normalize_requests
SELECT * FROM normalize_requests WHERE crm_prod_nm IN ('gepard', 'gepard_saved')
