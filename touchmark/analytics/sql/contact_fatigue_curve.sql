-- uses: dated_touches
WITH sendings AS (
    SELECT crm_prod_nm, bool_or(responded) AS answered,
           row_number() OVER (PARTITION BY crm_prod_nm, campaign_nm, customer_id ORDER BY contact_dttm) AS sending_no
    FROM dated_touches
    WHERE NOT is_control AND NOT is_failed
    GROUP BY crm_prod_nm, campaign_nm, customer_id, contact_dttm
)
SELECT crm_prod_nm, least(sending_no, 10)::INT AS attempt, count(*) AS sending_cnt,
       count(*) FILTER (answered) AS answered_cnt, avg(answered::INT) AS response_rate
FROM sendings
GROUP BY ALL
