-- uses: counted_touches
SELECT * EXCLUDE (is_control, is_failed, copies, copy_no)
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM counted_touches)
