SELECT channel_cd, date_trunc('hour', contact_dttm) AS hour_start,
       count(DISTINCT contact_id) AS contact_cnt,
       count(DISTINCT contact_id) FILTER (delivery_status = 'FAILED') AS failed_cnt,
       count(DISTINCT contact_id) FILTER (ctrl_grp_flg = 1) AS control_cnt
FROM contact_history
WHERE contact_id IS NOT NULL AND contact_dttm IS NOT NULL
GROUP BY ALL
