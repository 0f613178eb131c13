-- uses: normalize_requests
SELECT *
FROM normalize_requests
WHERE CASE crm_prod_nm
          WHEN 'dolphin' THEN contains(upper(product_nm), 'МАЛЫШ')
          WHEN 'casatka' THEN contains(upper(product_nm), 'ВЗРОСЛЫЙ')
          ELSE true END
