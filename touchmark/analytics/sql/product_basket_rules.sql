-- uses: request_rows, product_names
WITH RECURSIVE baskets AS (
    SELECT list(DISTINCT crm_prod_nm) AS basket FROM request_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
), product_sets AS (
    SELECT [crm_prod_nm] AS products FROM product_names
    UNION ALL
    SELECT list_append(products, crm_prod_nm) FROM product_sets JOIN product_names ON crm_prod_nm > products[-1]
), tested AS (
    SELECT array_to_string(products, '+') AS if_products, crm_prod_nm AS then_product,
           list_has_all(basket, products) AS has_if, list_contains(basket, crm_prod_nm) AS has_then
    FROM product_sets, product_names, baskets
    WHERE NOT list_contains(products, crm_prod_nm)
)
SELECT if_products, then_product, count(*) FILTER (has_if AND has_then) AS basket_cnt,
       basket_cnt / count(*) FILTER (has_if) AS confidence, confidence / avg(has_then::INT) AS lift
FROM tested
GROUP BY if_products, then_product
HAVING basket_cnt * 100 >= count(*)
