SELECT customer_id, contact_dttm, campaign_cd
FROM contact_history JOIN contact_offers USING (contact_id)
WHERE customer_id IS NOT NULL AND campaign_cd IS NOT NULL
