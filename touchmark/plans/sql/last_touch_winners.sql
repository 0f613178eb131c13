-- uses: covering_pairs
SELECT *
FROM covering_pairs
QUALIFY row_number() OVER (
    PARTITION BY crm_prod_nm, request_id
    ORDER BY contact_dttm DESC, contact_id DESC, offer_id DESC NULLS LAST, product_nm, customer_id, request_dt,
             issue_id, issue_dt, start_dt, issue_sum, campaign_nm, channel_cd
) = 1
