-- uses: last_touch_winners
WITH sends AS (
    SELECT DISTINCT contact_id, channel_cd, contact_dttm
    FROM contact_history
    WHERE ctrl_grp_flg IS DISTINCT FROM 1 AND contact_id IS NOT NULL AND channel_cd IS NOT NULL AND contact_dttm IS NOT NULL
), priced AS (
    SELECT *, (SELECT cost_cents / 100 FROM channel_costs c
               WHERE c.channel_cd = sends.channel_cd AND valid_from <= contact_dttm AND cost_cents >= 0
               ORDER BY valid_from DESC, cost_cents DESC LIMIT 1) AS price
    FROM sends
), names AS (
    SELECT DISTINCT contact_id, campaign_nm FROM contact_offers JOIN campaigns USING (campaign_cd) WHERE campaign_nm IS NOT NULL
), entries AS (
    SELECT campaign_nm, true AS is_send, price / count(*) OVER (PARTITION BY contact_id, channel_cd, contact_dttm) AS share
    FROM priced LEFT JOIN names USING (contact_id)
    UNION ALL BY NAME
    SELECT campaign_nm, false AS is_send, issue_sum AS amount FROM last_touch_winners
), totals AS (
    SELECT campaign_nm, count(*) FILTER (is_send) AS send_cnt, count(*) FILTER (is_send AND share IS NULL) AS unpriced_cnt,
           coalesce(sum(share), 0) AS spend, count(*) FILTER (NOT is_send) AS request_cnt,
           coalesce(sum(amount), 0)::DECIMAL(35, 2) AS issue_sum
    FROM entries GROUP BY campaign_nm
)
SELECT *, spend / nullif(request_cnt, 0) AS cost_per_request, issue_sum::DOUBLE / nullif(spend, 0) AS money_per_cost FROM totals
