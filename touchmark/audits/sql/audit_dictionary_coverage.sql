-- uses: product_names
SELECT campaign_nm, product_cd,
       count(DISTINCT contact_id) AS contact_cnt,
       count(DISTINCT crm_prod_nm) AS label_cnt,
       CASE WHEN label_cnt = 0 THEN 'missing'
            WHEN label_cnt > 1 THEN 'conflict'
            WHEN min(crm_prod_nm) IN (FROM product_names UNION SELECT 'No product') THEN 'ok'
            ELSE 'invalid' END AS verdict
FROM contact_offers
JOIN personal_offers USING (offer_id)
JOIN campaigns USING (campaign_cd)
LEFT JOIN campaign_dict USING (campaign_nm, product_cd)
WHERE campaign_nm IS NOT NULL AND product_cd IS NOT NULL
GROUP BY campaign_nm, product_cd
