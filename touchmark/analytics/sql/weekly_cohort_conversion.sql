-- uses: product_touches, request_rows
WITH starts AS (
    SELECT crm_prod_nm, customer_id, min(window_start) AS started
    FROM product_touches
    WHERE contact_dttm IS NOT NULL
    GROUP BY ALL
), members AS (
    SELECT crm_prod_nm, date_trunc('week', started)::DATE AS cohort_week,
           ((epoch_us(min(request_dt) FILTER (request_dt >= started)) - epoch_us(started))
               // (7 * 86400000000))::INT AS converted
    FROM starts LEFT JOIN request_rows USING (crm_prod_nm, customer_id)
    GROUP BY crm_prod_nm, customer_id, started
), weeks AS (
    SELECT crm_prod_nm, cohort_week, 0 AS week_no FROM members
    UNION
    SELECT crm_prod_nm, cohort_week, converted FROM members WHERE converted IS NOT NULL
)
SELECT crm_prod_nm, cohort_week, week_no, count(*) AS cohort_size,
       count(*) FILTER (converted = week_no) AS converted_cnt,
       count(*) FILTER (converted <= week_no) / count(*) AS cumulative_rate
FROM weeks JOIN members USING (crm_prod_nm, cohort_week)
GROUP BY crm_prod_nm, cohort_week, week_no
