SELECT channel_cd, contact_history_status_cd, contact_id, ctrl_grp_flg, customer_id, delivery_status,
       participant_id, contact_dttm
FROM contact_history
WHERE channel_cd IN ('telegramm', 'telepathy')
