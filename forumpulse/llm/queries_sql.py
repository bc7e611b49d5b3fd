"""DuckDB SQL for the columns of the corpus queries that do not depend on a model or a plan."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

TEXT_COUNTS = rf"""
WITH parts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_zip(words, words[2:], words[3:], true)) AS three_words
    FROM parts
), repeated AS (
    SELECT row, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row, three_words) > 1), range(3) AS steps(step)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM parts LEFT JOIN repeated USING (row)
"""

ADD_ONE_SCORES = f"""
WITH RECURSIVE checksums AS (
    SELECT DISTINCT doc_id, 0 AS step, 4294967295::BIGINT AS crc FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii(substr(doc_id::VARCHAR, step // 8 + 1)) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(arg_max(crc, step), 4294967295) % 7 = 2 AS held_out FROM checksums GROUP BY doc_id
), tokens AS (
    SELECT row, doc_id, coalesce(held_out, false) AS held_out,
           translate(unnest(list_append({_WORDS}, ' end')), {_LOWER}) AS token
    FROM (SELECT row_number() OVER () AS row, * FROM documents) LEFT JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY row, doc_id, held_out, train_tokens
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT row_number() OVER () AS row, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, own.host, own.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses AS own
LEFT JOIN rules ON ends_with('.' || own.host, '.' || rules.host) AND starts_with(own.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(rule) DESC) = 1
"""
