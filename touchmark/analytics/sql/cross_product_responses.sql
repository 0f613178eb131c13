-- uses: current_requests, product_touches
WITH covered AS (
    SELECT DISTINCT t.crm_prod_nm AS advertised_product, r.crm_prod_nm AS requested_product, r.request_id, r.issue_sum,
           NOT bool_or(t.crm_prod_nm = r.crm_prod_nm) OVER (PARTITION BY r.crm_prod_nm, r.request_id) AS extra
    FROM current_requests r JOIN product_touches t USING (customer_id)
    WHERE window_start <= request_dt AND request_dt < window_end
)
SELECT advertised_product, requested_product, count(*) AS request_cnt, count(*) FILTER (extra) AS extra_cnt,
       coalesce(sum(issue_sum) FILTER (extra), 0)::DECIMAL(35, 2) AS extra_sum
FROM covered
GROUP BY ALL
