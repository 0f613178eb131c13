-- uses: attach_offer_product
SELECT o.*, p.product_name
FROM attach_offer_product o LEFT JOIN product_dict p USING (product_cd)
