-- The exact figures that approx_rolling_reach estimates.
SELECT DISTINCT channel_cd, contact_dttm::DATE AS contact_day,
       count(DISTINCT customer_id) OVER (channel RANGE CURRENT ROW) AS reach_1d,
       count(DISTINCT customer_id) OVER (channel RANGE INTERVAL 27 DAYS PRECEDING) AS reach_28d
FROM contact_history
WHERE customer_id IS NOT NULL AND contact_dttm IS NOT NULL
WINDOW channel AS (PARTITION BY channel_cd ORDER BY contact_dttm::DATE)
