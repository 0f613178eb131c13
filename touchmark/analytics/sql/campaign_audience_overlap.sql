-- uses: campaign_contacts
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_cd) AS audience
    FROM (SELECT DISTINCT campaign_cd, customer_id FROM campaign_contacts)
)
SELECT a.campaign_cd AS campaign_a, b.campaign_cd AS campaign_b, a.audience AS size_a, b.audience AS size_b,
       count(*) AS shared_cnt, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.customer_id = b.customer_id AND a.campaign_cd < b.campaign_cd
GROUP BY a.campaign_cd, b.campaign_cd, a.audience, b.audience
