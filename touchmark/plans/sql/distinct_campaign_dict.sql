SELECT DISTINCT campaign_nm, product_cd, crm_prod_nm FROM campaign_dict
