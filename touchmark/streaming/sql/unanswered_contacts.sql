-- uses: dated_touches
SELECT crm_prod_nm, channel_cd, campaign_nm, customer_id, contact_id, offer_id, contact_dttm, window_end
FROM dated_touches
WHERE NOT (is_control OR is_failed OR responded) AND window_end <= (SELECT max(contact_dttm) FROM contact_history)
