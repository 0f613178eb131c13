SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, keeper, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY payload) AS keeper, payload_bytes >= 1000 AND page_id != keeper AS is_revisit
    FROM pages
)
