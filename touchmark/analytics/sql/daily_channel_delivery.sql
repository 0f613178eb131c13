SELECT *, sum(failed_cnt) OVER week / nullif(sum(row_cnt - control_cnt) OVER week, 0) AS failure_rate_7d
FROM (
    SELECT channel_cd, contact_dttm::DATE AS contact_day, count(*) AS row_cnt,
           count(*) FILTER (ctrl_grp_flg = 1) AS control_cnt,
           count(*) FILTER (ctrl_grp_flg IS DISTINCT FROM 1 AND delivery_status = 'FAILED') AS failed_cnt,
           count(DISTINCT customer_id) AS customer_cnt
    FROM (SELECT DISTINCT * FROM contact_history WHERE contact_dttm IS NOT NULL)
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY channel_cd ORDER BY contact_day RANGE INTERVAL 6 DAYS PRECEDING)
