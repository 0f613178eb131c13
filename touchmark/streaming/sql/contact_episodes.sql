WITH marked AS (
    SELECT customer_id, contact_dttm,
           contact_dttm >= lag(contact_dttm) OVER (PARTITION BY customer_id ORDER BY contact_dttm) + INTERVAL 168 HOURS
               AS starts
    FROM contact_history
    WHERE customer_id IS NOT NULL AND contact_dttm IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY contact_dttm) AS episode FROM marked
)
SELECT customer_id, min(contact_dttm) AS first_dttm, max(contact_dttm) AS last_dttm, count(*) AS row_cnt
FROM numbered
GROUP BY customer_id, episode
