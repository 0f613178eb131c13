-- Every touch with every request row in its window.
-- uses: product_touches, request_rows
SELECT crm_prod_nm, request_id, customer_id, channel_cd, campaign_nm, contact_id, offer_id, contact_dttm,
       is_control, is_failed, product_nm, request_dt, issue_id, issue_dt, start_dt, issue_sum
FROM product_touches JOIN request_rows USING (crm_prod_nm, customer_id)
WHERE window_start <= request_dt AND request_dt < window_end
