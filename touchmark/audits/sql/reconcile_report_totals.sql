-- uses: last_touch_winners, attribute_responses, campaign_response_report
WITH totals(source, row_cnt, request_cnt, issue_cnt, issue_sum) AS (
    SELECT 'winners', count(*), count(request_id), count(issue_id), coalesce(sum(issue_sum), 0) FROM last_touch_winners
    UNION ALL
    SELECT 'responses', count(*), count(request_id), count(issue_id), coalesce(sum(issue_sum), 0)
    FROM attribute_responses
    UNION ALL
    SELECT 'report', count(*), coalesce(sum(request_cnt), 0)::BIGINT, coalesce(sum(issue_cnt), 0)::BIGINT,
           coalesce(sum(issue_sum), 0)
    FROM campaign_response_report
)
SELECT * REPLACE (issue_sum::DECIMAL(35, 2) AS issue_sum),
       request_cnt - (SELECT request_cnt FROM totals WHERE source = 'winners') AS excess_requests,
       (issue_sum - (SELECT issue_sum FROM totals WHERE source = 'winners'))::DECIMAL(35, 2) AS excess_sum
FROM totals
