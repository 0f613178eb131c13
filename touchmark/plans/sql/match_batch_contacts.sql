-- uses: attach_responses
SELECT r.*, (
    SELECT count(*)
    FROM batch_contacts b
    WHERE b.crm_prod_nm = r.crm_prod_nm AND b.customer_id = r.customer_id
      AND b.contact_dt > r.contact_dttm AND b.contact_dt < coalesce(r.request_dt, 'infinity')
) AS follow_ups
FROM attach_responses r
