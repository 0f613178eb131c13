-- swaps: competing_communications for competing_with_mobile
-- uses: attribute_responses
SELECT * FROM attribute_responses
