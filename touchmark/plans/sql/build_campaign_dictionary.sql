-- uses: classify_campaigns
SELECT DISTINCT campaign_nm, product_cd, crm_prod_nm FROM classify_campaigns
