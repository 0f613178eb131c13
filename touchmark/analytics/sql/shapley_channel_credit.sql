-- uses: request_rows
WITH channels AS (
    SELECT unnest(['telegramm', 'telepathy', 'email', 'sms']) AS channel_cd
), units AS (
    SELECT customer_id, date_trunc('week', contact_dttm) AS monday, list_sort(list(DISTINCT channel_cd)) AS mix
    FROM contact_history SEMI JOIN channels USING (channel_cd)
    WHERE customer_id IS NOT NULL AND contact_dttm IS NOT NULL AND ctrl_grp_flg IS DISTINCT FROM 1
    GROUP BY ALL
), mixes AS (
    SELECT mix, avg(EXISTS (
        SELECT 1 FROM request_rows r WHERE r.customer_id = u.customer_id AND date_trunc('week', request_dt) = monday
    )::INT) AS value
    FROM units u
    GROUP BY mix
), orderings AS (
    SELECT [a.channel_cd, b.channel_cd, c.channel_cd, d.channel_cd] AS ordering
    FROM channels a, channels b, channels c, channels d
    WHERE list_unique(ordering) = 4
), gains AS (
    SELECT ordering[place] AS channel_cd, avg(coalesce(with_it.value, 0) - coalesce(without_it.value, 0)) AS gain
    FROM orderings CROSS JOIN range(1, 5) AS places(place)
    LEFT JOIN mixes with_it ON with_it.mix = list_sort(ordering[:place])
    LEFT JOIN mixes without_it ON place > 1 AND without_it.mix = list_sort(ordering[:place - 1])
    GROUP BY ALL
)
SELECT channel_cd, (SELECT count(*) FROM units WHERE list_contains(mix, channel_cd)) AS unit_cnt, gain AS shapley_value
FROM gains
