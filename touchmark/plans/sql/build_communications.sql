-- uses: outbound_communications, mobile_communications
SELECT * FROM outbound_communications
UNION ALL BY NAME
SELECT * FROM mobile_communications
