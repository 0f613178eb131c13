-- uses: stage_offers_and_reactions
SELECT o.*, p.product_cd
FROM stage_offers_and_reactions o LEFT JOIN personal_offers p USING (offer_id)
