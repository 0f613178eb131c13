-- uses: competing_communications
SELECT crm_prod_nm, channel_cd, campaign_nm, customer_id, contact_id, offer_id, contact_dttm
FROM competing_communications
