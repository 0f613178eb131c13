-- uses: filter_requests_by_tariff
SELECT * FROM filter_requests_by_tariff WHERE crm_prod_nm IN ('dolphin', 'casatka')
