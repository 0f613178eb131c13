-- uses: normalize_requests
SELECT crm_prod_nm, (issue_dt::DATE - days_back::INT)::TIMESTAMP AS span_start, count(*) AS issue_cnt,
       coalesce(sum(issue_sum), 0)::DECIMAL(35, 2) AS issue_sum
FROM (
    SELECT DISTINCT crm_prod_nm, issue_id, issue_dt, issue_sum
    FROM normalize_requests
    WHERE issue_id IS NOT NULL AND issue_dt IS NOT NULL
), range(7) AS spans(days_back)
GROUP BY ALL
