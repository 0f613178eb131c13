-- uses: attribute_responses
SELECT contact_id, offer_id, customer_id,
       count(request_id) AS request_cnt,
       count(issue_id) AS issue_cnt,
       min(request_dt) AS request_dt,
       min(issue_dt) AS issue_dt,
       sum(issue_sum)::DECIMAL(35, 2) AS issue_sum,
       sum(cnt_batch_contacts_after)::BIGINT AS cnt_batch_contacts_after
FROM attribute_responses
GROUP BY contact_id, offer_id, customer_id
