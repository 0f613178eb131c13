-- uses: product_names, current_requests, product_touches
WITH cells AS (
    FROM product_names, unnest(['telegramm', 'telepathy']) AS c(channel_cd), unnest([1, 3, 7, 14, 30]) AS w(window_days)
), covered AS (
    SELECT DISTINCT crm_prod_nm, channel_cd, window_days, request_id, issue_sum
    FROM current_requests
    JOIN product_touches USING (crm_prod_nm, customer_id)
    JOIN cells USING (crm_prod_nm, channel_cd)
    WHERE window_start <= request_dt AND request_dt < window_start + to_days(window_days)
)
SELECT crm_prod_nm, channel_cd, window_days, count(request_id) AS request_cnt,
       coalesce(sum(issue_sum), 0)::DECIMAL(35, 2) AS issue_sum
FROM cells LEFT JOIN covered USING (crm_prod_nm, channel_cd, window_days)
GROUP BY ALL
