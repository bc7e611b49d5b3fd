"""DuckDB reference SQL for model inputs and for lexicon expansion, the only model query with an exact result."""

from __future__ import annotations

from forumpulse.plans.sql_parts import clean_items, words

COMMENTS_WITH_STORED_SCORES = """
    SELECT c.*, sentiment_score_title AS score
    FROM forum_comments c LEFT JOIN comment_scores ON uuid = comment_uid WHERE body IS NOT NULL"""

POST_ENGAGEMENT = """
    SELECT *, ln(1 + num_comments) AS actual, subreddit || (coalesce(selftext, '') = '') AS traits
    FROM forum_posts WHERE num_comments >= 0"""

_PROPAGATION_CTES = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT p.word, coalesce(any_value(l.valence), sum(weight * s.valence) / sum(weight)) AS valence
        FROM pairs p JOIN step_{step} s ON s.word = neighbour LEFT JOIN lexicon l ON l.word = p.word
        GROUP BY p.word)""" for step in range(10))

SUGGESTED_VALENCES = f"""
    WITH held AS MATERIALIZED (SELECT DISTINCT uuid, word FROM ({words(clean_items("post"))})),
    pairs AS MATERIALIZED (
        SELECT a.word, b.word AS neighbour, count(*) AS weight
        FROM held a JOIN held b ON a.uuid = b.uuid AND a.word <> b.word GROUP BY ALL),
    step_0 AS (SELECT DISTINCT word, coalesce(valence, 0) AS valence FROM held LEFT JOIN lexicon USING (word)),
    {_PROPAGATION_CTES}
    SELECT word, count(*) AS n_titles, valence FROM step_10 JOIN held USING (word)
    WHERE word NOT IN (SELECT word FROM lexicon WHERE valence IS NOT NULL)
    GROUP BY word, valence"""
