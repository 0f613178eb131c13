WITH texts AS (
    SELECT doc_id, NULL AS item, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), worded AS (
    SELECT doc_id, item, is_document,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS run
    FROM worded WHERE NOT is_document AND len(words) > 0
), document_words AS (
    SELECT doc_id, first_word, list(word) OVER (PARTITION BY doc_id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(range(len(words))) AS first_word, unnest(words) AS word FROM worded WHERE is_document)
), document_windows AS (
    SELECT doc_id, first_word, array_to_string(ahead[:width], ' ') AS run
    FROM document_words, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word
          FROM document_windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE is_document
