WITH RECURSIVE recipients AS (
    SELECT DISTINCT customer_id, participant_id FROM contact_history WHERE customer_id IS NOT NULL
), reachable AS (
    SELECT customer_id, customer_id AS other_id FROM recipients
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN recipients a ON a.customer_id = r.other_id JOIN recipients b USING (participant_id)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
