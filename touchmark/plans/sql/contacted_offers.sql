-- uses: attach_offers
SELECT offer_id, participant_id, product_cd
FROM personal_offers
WHERE offer_id IN (SELECT offer_id FROM attach_offers)
