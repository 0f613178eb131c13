SELECT *, count(*) OVER (
    PARTITION BY customer_id ORDER BY epoch_us(contact_dttm)
    RANGE BETWEEN 168 * 3600000000 - 1 PRECEDING AND CURRENT ROW
) AS recent_cnt
FROM (
    SELECT customer_id, contact_id, min(contact_dttm) AS contact_dttm
    FROM contact_history
    WHERE customer_id IS NOT NULL AND contact_id IS NOT NULL AND contact_dttm IS NOT NULL
      AND ctrl_grp_flg IS DISTINCT FROM 1
    GROUP BY customer_id, contact_id
)
QUALIFY recent_cnt > 5
