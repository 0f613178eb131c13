-- uses: attach_mobile_branch
SELECT 10000000000 + row_number() OVER (
           ORDER BY customer_id, contact_dttm, offer_id, product_cd, campaign_cd, branch_id, branch_nm
       ) AS contact_id, *
FROM attach_mobile_branch
