-- uses: last_touch_winners, product_touches
WITH candidates AS (
    SELECT t.crm_prod_nm, t.campaign_nm, t.channel_cd, w.request_id, coalesce(w.issue_sum, 0)::DOUBLE AS amount,
           ((t.channel_cd, t.campaign_nm, t.contact_id, t.offer_id, t.contact_dttm)
               = (w.channel_cd, w.campaign_nm, w.contact_id, w.offer_id, w.contact_dttm))::INT AS is_last,
           (t.contact_dttm = min(t.contact_dttm) OVER (PARTITION BY w.crm_prod_nm, w.request_id))::INT AS is_first,
           pow(0.5, w.request_dt::DATE - t.contact_dttm::DATE) AS decay
    FROM last_touch_winners w JOIN product_touches t USING (crm_prod_nm, customer_id)
    WHERE t.window_start <= w.request_dt AND w.request_dt < t.window_end
), shares AS (
    SELECT *, is_first / sum(is_first) OVER request AS first_share, 1 / count(*) OVER request AS linear_share,
           decay / sum(decay) OVER request AS decay_share
    FROM candidates
    WINDOW request AS (PARTITION BY crm_prod_nm, request_id)
)
SELECT crm_prod_nm, campaign_nm, channel_cd, sum(is_last)::DOUBLE AS last_credit, sum(first_share) AS first_credit,
       sum(linear_share) AS linear_credit, sum(decay_share) AS decay_credit, sum(linear_share * amount) AS linear_sum
FROM shares
GROUP BY ALL
