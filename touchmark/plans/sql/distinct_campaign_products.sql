-- uses: attach_campaign_name
SELECT DISTINCT campaign_nm, product_cd FROM attach_campaign_name
