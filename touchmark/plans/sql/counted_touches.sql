-- uses: competing_communications
SELECT crm_prod_nm, channel_cd, campaign_nm, customer_id, contact_id, offer_id, contact_dttm,
       coalesce(bool_or(ctrl_grp_flg = 1), false) AS is_control,
       coalesce(bool_or(delivery_status = 'FAILED'), false) AS is_failed,
       contact_dttm::DATE::TIMESTAMP AS window_start,
       (contact_dttm::DATE + CASE channel_cd WHEN 'telegramm' THEN 1 ELSE 7 END)::TIMESTAMP AS window_end,
       count(*) AS copies
FROM competing_communications
GROUP BY crm_prod_nm, channel_cd, campaign_nm, customer_id, contact_id, offer_id, contact_dttm
