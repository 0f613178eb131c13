-- uses: attach_campaign_name
SELECT * EXCLUDE (lowered, code),
       CASE WHEN campaign_nm IS NULL THEN NULL
            WHEN regexp_matches(lowered, ' (dolphin|ps|dolphin[+]ps) ') THEN 'dolphin'
            WHEN contains(lowered, ' casatka ') THEN 'casatka'
            WHEN regexp_matches(lowered, 'pills|ln_') THEN 'pills'
            WHEN contains(lowered, 'gepard') AND NOT contains(lowered, 'gepard_save')
                 AND NOT contains(code, 'gepard_saved') THEN 'gepard'
            WHEN contains(lowered, 'gepard_save') OR contains(code, 'gepard_save') THEN 'gepard_saved'
            WHEN contains(lowered, 'monkey') THEN 'monkey'
            WHEN contains(lowered, 'alert') OR regexp_matches(campaign_nm, 'Giraffik|Rhinocerus|Lion|Cobra')
                THEN 'No product'
       END AS crm_prod_nm
FROM (SELECT *, lower(campaign_nm) AS lowered, coalesce(product_cd, '') AS code FROM attach_campaign_name)
