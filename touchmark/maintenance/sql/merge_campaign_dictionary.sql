-- uses: distinct_campaign_dict, build_campaign_dictionary
WITH stored AS (
    SELECT * FROM distinct_campaign_dict WHERE campaign_nm IS NOT NULL AND product_cd IS NOT NULL
), entered AS (
    SELECT * FROM stored WHERE crm_prod_nm IS NOT NULL
), proposed AS (
    SELECT * FROM build_campaign_dictionary WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, 'kept' AS action FROM entered
UNION ALL
SELECT campaign_nm, product_cd, p.crm_prod_nm, if(p.crm_prod_nm IS NULL, 'kept', 'updated')
FROM stored ANTI JOIN entered USING (campaign_nm, product_cd) LEFT JOIN proposed p USING (campaign_nm, product_cd)
UNION ALL
SELECT *, 'inserted' FROM proposed ANTI JOIN stored USING (campaign_nm, product_cd)
