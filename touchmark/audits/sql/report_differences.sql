-- The units that differ between the relations old_report and new_report.
WITH both_reports AS (
    SELECT {'customer_id': customer_id, 'contact_id': contact_id, 'offer_id': offer_id} AS unit, *
    FROM (SELECT false AS is_new, * FROM old_report UNION ALL BY NAME SELECT true AS is_new, * FROM new_report)
), differing AS (
    SELECT DISTINCT unit
    FROM (SELECT * EXCLUDE (is_new), sum(if(is_new, 1, -1)) AS surplus FROM both_reports GROUP BY ALL)
    WHERE surplus != 0
), cells AS (
    FROM (SELECT unit, is_new, COLUMNS(* EXCLUDE (unit, is_new))::VARCHAR FROM both_reports)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (unit, is_new))))
), one_sided AS (
    SELECT unit, string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM (SELECT unit, name FROM cells GROUP BY unit, name, cell HAVING count(DISTINCT is_new) = 1)
    GROUP BY unit
), units AS (
    SELECT unit, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           coalesce(max(request_cnt) FILTER (is_new), 0) - coalesce(max(request_cnt) FILTER (NOT is_new), 0) AS requests,
           coalesce(max(issue_sum) FILTER (is_new), 0) - coalesce(max(issue_sum) FILTER (NOT is_new), 0) AS money
    FROM both_reports
    GROUP BY unit
)
SELECT unit.customer_id, unit.contact_id, unit.offer_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_rows, new_rows, if(change = 'changed', coalesce(names, ''), NULL) AS changed_columns,
       requests AS request_delta, money::DECIMAL(35, 2) AS sum_delta
FROM units JOIN differing USING (unit) LEFT JOIN one_sided USING (unit)
