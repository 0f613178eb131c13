-- The exact figures that approx_campaign_reach estimates.
-- uses: campaign_contacts
SELECT campaign_cd, period, count(DISTINCT customer_id) AS reach
FROM (SELECT *, unnest([strftime(contact_dttm, '%Y-%m'), 'all']) AS period FROM campaign_contacts)
WHERE period IS NOT NULL
GROUP BY ALL
