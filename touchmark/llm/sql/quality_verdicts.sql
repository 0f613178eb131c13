WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, first_word, list(word) OVER (PARTITION BY doc_id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(range(len(words))) AS first_word, unnest(words) AS word FROM parts)
), repeated AS (
    SELECT doc_id, first_word FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(first_word, first_word + 8)) AS word FROM repeated) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           (n_words < 20)::BIGINT
           + 2 * (100 * n_repeat_words > 30 * n_words)::INT
           + 4 * (100 * n_dup_lines > 30 * len(lines))::INT
           + 8 * (100 * n_symbols > 10 * n_words)::INT
           + 16 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
           + 32 * (100 * len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > 20 * n_words)::INT
           + 64 * (100 * len(regexp_extract_all(body, '\p{Lu}')) > 40 * word_chars)::INT
           + 128 * (100 * len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•]')]) > 90 * len(lines))::INT
           + 256 * (100 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) > 30 * len(lines))::INT
           + 512 * (100 * len([l FOR l IN lines IF regexp_matches(l, '[.!?"''。][\x20\x09-\x0D]*$')]) < 12 * len(lines))::INT
           AS failed_rules
    FROM parts LEFT JOIN covered USING (doc_id)
)
SELECT *, failed_rules & 3 != 0 AS base_failed, failed_rules & 127 = 0 AND bit_count(failed_rules) <= 1 AS kept,
       '2' AS policy_version
FROM judged
