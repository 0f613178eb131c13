-- uses: last_touch_winners, product_touches
WITH flagged AS (
    SELECT *, is_control OR is_failed OR contact_dttm > request_dt AS doubtful, EXISTS (
        SELECT 1
        FROM product_touches t
        WHERE t.crm_prod_nm = w.crm_prod_nm AND t.customer_id = w.customer_id AND t.contact_dttm = w.contact_dttm
          AND (t.contact_id != w.contact_id OR t.offer_id != w.offer_id)
          AND t.window_start <= w.request_dt AND w.request_dt < t.window_end
    ) AS tied
    FROM last_touch_winners w
)
SELECT crm_prod_nm, channel_cd,
       count(*) AS request_cnt,
       count(*) FILTER (is_control) AS control_cnt,
       count(*) FILTER (is_failed) AS failed_cnt,
       count(*) FILTER (contact_dttm > request_dt) AS after_request_cnt,
       count(*) FILTER (doubtful) AS doubtful_cnt,
       coalesce(sum(issue_sum) FILTER (doubtful), 0)::DECIMAL(35, 2) AS doubtful_sum,
       count(*) FILTER (tied) AS tied_cnt
FROM flagged
GROUP BY crm_prod_nm, channel_cd
