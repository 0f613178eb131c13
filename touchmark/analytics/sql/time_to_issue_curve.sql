-- uses: current_requests
WITH waits AS (
    SELECT crm_prod_nm, (issue_dt < '2024-07-01') IS TRUE AS issued,
           (if(issued, issue_dt::DATE, DATE '2024-06-30') - request_dt::DATE)::INT AS wait_days
    FROM current_requests
    WHERE request_dt < '2024-07-01' AND (issue_dt < request_dt) IS NOT TRUE
), counted AS (
    SELECT crm_prod_nm, wait_days, count(*) FILTER (issued) AS issued_cnt, count(*) FILTER (NOT issued) AS open_cnt,
           sum(count(*)) OVER (PARTITION BY crm_prod_nm ORDER BY wait_days DESC)::BIGINT AS at_risk_cnt
    FROM waits
    GROUP BY crm_prod_nm, wait_days
)
SELECT *, product(1 - issued_cnt / at_risk_cnt) OVER (PARTITION BY crm_prod_nm ORDER BY wait_days) AS still_waiting
FROM counted
