-- uses: product_touches, last_touch_winners
WITH periods AS (
    SELECT t.*, count(w.request_dt) > 0 AS won, min(w.request_dt) AS first_request
    FROM product_touches t
    LEFT JOIN last_touch_winners w
        USING (crm_prod_nm, channel_cd, campaign_nm, customer_id, contact_id, offer_id, contact_dttm)
    WHERE t.contact_dttm IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT *, (
        SELECT count(DISTINCT contact_dt)
        FROM batch_contacts b
        WHERE b.crm_prod_nm = p.crm_prod_nm AND b.customer_id = p.customer_id
          AND p.contact_dttm < b.contact_dt AND b.contact_dt < coalesce(p.first_request, p.window_end)
    ) AS follow_ups
    FROM periods p
)
SELECT crm_prod_nm, channel_cd, follow_ups, count(*) AS touch_cnt, count(*) FILTER (won) AS won_cnt,
       avg(won::INT) AS win_rate
FROM counted
GROUP BY ALL
