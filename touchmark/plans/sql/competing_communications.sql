-- The communications that can win a request. App offers have no product, so they are not among them.
-- uses: outbound_communications, product_names
SELECT * FROM outbound_communications SEMI JOIN product_names USING (crm_prod_nm)
