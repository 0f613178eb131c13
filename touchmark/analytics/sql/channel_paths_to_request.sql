-- uses: product_touches, current_requests
WITH steps AS (
    SELECT crm_prod_nm, customer_id, contact_dttm AS step_time, channel_cd AS step FROM product_touches
    UNION
    SELECT crm_prod_nm, customer_id, contact_dt, 'batch' FROM batch_contacts
), histories AS (
    SELECT r.crm_prod_nm, r.issue_sum, list(step ORDER BY step_time, step) FILTER (step IS NOT NULL) AS taken
    FROM current_requests r
    LEFT JOIN steps s ON s.crm_prod_nm = r.crm_prod_nm AND s.customer_id = r.customer_id
        AND r.request_dt - INTERVAL 720 HOURS <= step_time AND step_time < r.request_dt
    GROUP BY r.crm_prod_nm, r.request_id, r.issue_sum
), merged AS (
    SELECT *, list_filter(taken, lambda step, place: place = 1 OR step != taken[place - 1]) AS runs FROM histories
)
SELECT crm_prod_nm, coalesce(array_to_string(runs[greatest(len(runs) - 2, 1):], '>'), 'none') AS path,
       count(*) AS request_cnt, coalesce(sum(issue_sum), 0)::DECIMAL(35, 2) AS issue_sum
FROM merged
GROUP BY ALL
