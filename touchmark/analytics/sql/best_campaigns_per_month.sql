-- uses: last_touch_winners
WITH monthly AS (
    SELECT crm_prod_nm, date_trunc('month', contact_dttm)::DATE AS month_start, campaign_nm,
           count(*) AS request_cnt, coalesce(sum(issue_sum), 0)::DECIMAL(35, 2) AS issue_sum
    FROM last_touch_winners
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY crm_prod_nm, month_start ORDER BY issue_sum DESC, request_cnt DESC, campaign_nm
    )::INT AS place
    FROM monthly
)
SELECT now.*, earlier.place AS previous_place
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.crm_prod_nm = now.crm_prod_nm AND earlier.campaign_nm = now.campaign_nm
    AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
WHERE now.place <= 5
