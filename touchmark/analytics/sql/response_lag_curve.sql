-- uses: last_touch_winners
SELECT *, sum(request_cnt) OVER (curve ORDER BY lag_hours) / sum(request_cnt) OVER curve AS cumulative_share
FROM (
    SELECT crm_prod_nm, channel_cd, floor((epoch_us(request_dt) - epoch_us(contact_dttm)) / 3.6e9)::INT AS lag_hours,
           count(*) AS request_cnt
    FROM last_touch_winners
    GROUP BY ALL
)
WINDOW curve AS (PARTITION BY crm_prod_nm, channel_cd)
