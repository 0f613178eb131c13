-- uses: stage_offer_products, distinct_campaigns
SELECT o.*, c.campaign_nm
FROM stage_offer_products o LEFT JOIN distinct_campaigns c USING (campaign_cd)
