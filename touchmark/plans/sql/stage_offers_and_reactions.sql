-- uses: attach_offers
SELECT o.*, r.agree_resp, r.think_resp, r.delay_resp, r.sounded_resp, r.decline_resp
FROM attach_offers o
LEFT JOIN customer_reactions r ON r.offer_id = o.offer_id AND r.gold_customer_id = o.customer_id
