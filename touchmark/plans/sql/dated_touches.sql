-- uses: product_touches, request_rows
SELECT t.*, EXISTS (
    SELECT 1
    FROM request_rows r
    WHERE r.crm_prod_nm = t.crm_prod_nm AND r.customer_id = t.customer_id
      AND t.window_start <= r.request_dt AND r.request_dt < t.window_end
) AS responded
FROM product_touches t
WHERE contact_dttm IS NOT NULL
