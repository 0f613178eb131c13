-- uses: product_names
SELECT customer_id, contact_dt, crm_prod_nm
FROM batch_contacts SEMI JOIN product_names USING (crm_prod_nm)
