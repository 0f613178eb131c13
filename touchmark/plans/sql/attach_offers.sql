-- uses: stage_contacts_with_branch
SELECT c.*, o.offer_id, o.campaign_cd
FROM stage_contacts_with_branch c LEFT JOIN contact_offers o USING (contact_id)
