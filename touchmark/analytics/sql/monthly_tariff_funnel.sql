-- uses: current_requests
SELECT crm_prod_nm, nullif(lower(trim(product_nm, ' ')), '') AS tariff,
       date_trunc('month', request_dt)::DATE AS month_start, count(*) AS request_cnt, count(issue_id) AS issue_cnt,
       count(issue_id) / count(*) AS issue_rate, coalesce(sum(issue_sum), 0)::DECIMAL(35, 2) AS issue_sum,
       median(issue_sum::DOUBLE) AS median_sum
FROM current_requests
WHERE request_dt IS NOT NULL
GROUP BY ALL
