-- uses: covering_pairs, product_touches
SELECT *, (SELECT count(*) FROM product_touches t
           WHERE t.crm_prod_nm = p.crm_prod_nm AND t.customer_id = p.customer_id AND t.channel_cd = p.channel_cd
             AND t.contact_dttm::DATE = p.contact_dttm::DATE) AS touch_cnt
FROM covering_pairs p
QUALIFY rank() OVER (
    PARTITION BY crm_prod_nm, customer_id, channel_cd, contact_dttm::DATE
    ORDER BY contact_dttm DESC, contact_id DESC, offer_id DESC, campaign_nm
) = 1
