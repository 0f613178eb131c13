SELECT contact_id, channel_cd, contact_history_status_cd, contact_dttm, ctrl_grp_flg, customer_id,
       delivery_status, participant_id
FROM contact_history
