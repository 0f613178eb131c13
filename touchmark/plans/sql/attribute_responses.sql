-- uses: match_batch_contacts
SELECT * EXCLUDE (copies, follow_ups, crm_prod_nm), follow_ups * copies AS cnt_batch_contacts_after, crm_prod_nm
FROM match_batch_contacts
