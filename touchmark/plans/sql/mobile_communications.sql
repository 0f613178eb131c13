-- uses: mobile_contact_ids
SELECT 'mob_app' AS channel_cd, 'SENT' AS contact_history_status_cd, contact_id, 0 AS ctrl_grp_flg, customer_id,
       'SENT' AS delivery_status, NULL::BIGINT AS participant_id, contact_dttm, branch_id, branch_nm, offer_id,
       campaign_cd, NULL::INT AS agree_resp, NULL::INT AS think_resp, NULL::INT AS delay_resp,
       NULL::INT AS sounded_resp, NULL::INT AS decline_resp, product_cd, product_cd AS product_name,
       product_cd AS campaign_nm, 'No product' AS crm_prod_nm
FROM mobile_contact_ids
