-- swaps: distinct_campaign_dict for build_campaign_dictionary
-- swaps: build_communications for outbound_communications
-- uses: campaign_response_report
SELECT * FROM campaign_response_report
