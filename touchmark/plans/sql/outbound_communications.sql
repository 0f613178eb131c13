-- uses: attach_campaign_name, distinct_campaign_dict
SELECT o.*, d.crm_prod_nm
FROM attach_campaign_name o LEFT JOIN distinct_campaign_dict d USING (campaign_nm, product_cd)
