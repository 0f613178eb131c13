-- uses: dated_touches
WITH members AS (
    SELECT crm_prod_nm, campaign_nm, customer_id, bool_or(is_control) AS control, bool_or(responded) AS responded
    FROM dated_touches
    GROUP BY ALL
), counted AS (
    SELECT crm_prod_nm, campaign_nm,
           count(*) FILTER (NOT control) AS treated_cnt,
           count(*) FILTER (control) AS control_cnt,
           count(*) FILTER (responded AND NOT control) AS treated_responders,
           count(*) FILTER (responded AND control) AS control_responders,
           avg(responded::INT) FILTER (NOT control) - avg(responded::INT) FILTER (control) AS uplift,
           avg(responded::INT) AS p
    FROM members
    GROUP BY ALL
)
SELECT * EXCLUDE (p),
       CASE WHEN p NOT IN (0, 1) THEN uplift / sqrt(p * (1 - p) * (1 / treated_cnt + 1 / control_cnt)) END AS z_score
FROM counted
