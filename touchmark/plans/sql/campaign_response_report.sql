-- uses: build_communications, rollup_responses
SELECT * FROM build_communications LEFT JOIN rollup_responses USING (contact_id, offer_id, customer_id)
