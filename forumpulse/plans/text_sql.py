"""DuckDB reference SQL for the text analytics queries."""

from __future__ import annotations

from forumpulse.plans.sql_parts import (
    CLEAN_POST_FIELDS,
    STOP_LIST,
    bigrams,
    clean_items,
    tokens_without_stop_words,
    text_without_stop_words,
    words,
)

CLEAN_POST_TEXT = CLEAN_POST_FIELDS

BODIES_WITHOUT_STOP_WORDS = f"""
    SELECT uuid, {text_without_stop_words("clean_text")} AS kept_text,
        (len(string_split(clean_text, ' ')) - len({tokens_without_stop_words("clean_text")}))::INT AS n_removed
    FROM ({clean_items("comment")}), {STOP_LIST}"""

LENGTH_HISTOGRAM = f"""
    WITH lengths AS (SELECT field, length(clean_text) AS n FROM ({CLEAN_POST_FIELDS})),
    ranges AS (SELECT field, min(n) AS lo, max(n) AS hi FROM lengths GROUP BY field)
    SELECT field, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start,
        lo + (bin + 1) * (hi - lo) / 50 AS bin_end, count(n) AS n_texts
    FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN (
        SELECT field, n, if(hi = lo, 0, least(50 * (n - lo) // (hi - lo), 49)) AS bin
        FROM lengths JOIN ranges USING (field)
    ) USING (field, bin)
    GROUP BY field, bin, lo, hi"""

TOP_TITLE_TOKENS = f"""
    SELECT word, count(*) AS n_occurrences, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_rank
    FROM (SELECT unnest(string_split(clean_text, ' ')) AS word FROM ({clean_items("post")}))
    GROUP BY word QUALIFY word_rank <= 10"""

WORD_COUNTS = f"SELECT field, word, count(*) AS n_occurrences FROM ({words(CLEAN_POST_FIELDS)}) GROUP BY ALL"

BIGRAM_COUNTS = f"""
    SELECT field, first_word || ' ' || second_word AS ngram, count(*) AS n_occurrences
    FROM ({bigrams(CLEAN_POST_FIELDS)}) GROUP BY ALL"""

DISTINCTIVE_WORDS = f"""
    SELECT subreddit, word, n_occurrences, n_forums, n_occurrences * ln(all_forums / n_forums) AS weight,
        (row_number() OVER (PARTITION BY subreddit ORDER BY round(weight, 6) DESC, word))::INT AS place
    FROM (
        SELECT subreddit, word, count(*) AS n_occurrences, count(*) OVER (PARTITION BY word) AS n_forums,
            count(DISTINCT subreddit) OVER () AS all_forums
        FROM ({words(CLEAN_POST_FIELDS)}) GROUP BY subreddit, word)
    WHERE n_forums < all_forums QUALIFY place <= 15"""

TRENDING_WORDS = f"""
    SELECT *, (n_recent + 1) / (n_earlier + 1) AS growth,
        (row_number() OVER (PARTITION BY subreddit ORDER BY growth DESC, word))::INT AS place
    FROM (
        SELECT subreddit, word,
            count(DISTINCT uuid) FILTER (api_timestamp >= '2023-06-10') AS n_recent,
            count(DISTINCT uuid) FILTER (api_timestamp < '2023-06-10') AS n_earlier
        FROM ({words(clean_items("comment"))})
        WHERE api_timestamp >= '2023-05-21' AND api_timestamp < '2023-06-30'
        GROUP BY subreddit, word)
    WHERE n_recent > n_earlier QUALIFY place <= 15"""

COLLOCATIONS = f"""
    SELECT *, log2(n_occurrences * sum(n_occurrences) OVER () / (
        sum(n_occurrences) OVER (PARTITION BY first_word) * sum(n_occurrences) OVER (PARTITION BY second_word)
    )) AS pmi
    FROM (SELECT first_word, second_word, count(*) AS n_occurrences FROM ({bigrams(CLEAN_POST_FIELDS)}) GROUP BY ALL)
    QUALIFY n_occurrences >= 5"""
