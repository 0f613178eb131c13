-- The communications that can win a request once the dictionary gives app offers a product.
-- uses: outbound_communications, mobile_communications, distinct_campaign_dict, product_names
SELECT *
FROM (
    SELECT * FROM outbound_communications
    UNION ALL BY NAME
    SELECT m.* EXCLUDE (crm_prod_nm), d.crm_prod_nm
    FROM mobile_communications m JOIN distinct_campaign_dict d USING (campaign_nm, product_cd)
) SEMI JOIN product_names USING (crm_prod_nm)
