"""Thread, author and reply graph analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.times import seconds_between
from forumpulse.kinds import KEY_COLUMNS
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.graphs import connected_components, page_rank
from forumpulse.operators.joins import broadcast_if_small, lookup_join
from forumpulse.operators.scoring import compute_contributions, score_raw_text
from forumpulse.store.scratch import materialize

# A comment belongs to the earliest post in the same forum whose id matches its submission_id.
THREAD_KEY = ["subreddit", "submission_id"]

_MASK_BITS = 64


def compute_thread_sentiment(
    posts: DataFrame, comments: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute each post's title sentiment, comment count, comment sentiment and time to first reply."""
    score = F.col("sentiment_score")
    thread_comments = comments.filter(F.col("submission_id").isNotNull()).select(
        *KEY_COLUMNS, "submission_id", "body"
    )
    reply_stats = (
        score_raw_text(thread_comments, "body", lexicon)
        .groupBy(THREAD_KEY)
        .agg(
            F.count("*").alias("n_comments"),
            F.avg(score).alias("comment_mean"),
            F.count_if(score < 0).alias("n_negative"),
            F.min("api_timestamp").alias("first_reply"),
        )
    )
    post_stats = (
        _get_thread_root_posts(posts).drop("author").join(reply_stats, THREAD_KEY)
    )
    return (
        score_raw_text(posts.select(*KEY_COLUMNS, "title"), "title", lexicon)
        .join(post_stats, KEY_COLUMNS, "left")
        .fillna(0, ["n_comments", "n_negative"])
        .select(
            *KEY_COLUMNS,
            score.alias("title_score"),
            "n_comments",
            "comment_mean",
            "n_negative",
            seconds_between("api_timestamp", "first_reply").alias(
                "first_reply_seconds"
            ),
        )
    )


def compute_sentiment_by_word(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate occurrences, negations and total score contribution per forum and lexicon word."""
    cleaned = clean_text_column(comments.select(*KEY_COLUMNS, "body"), "body")
    return (
        compute_contributions(cleaned, "clean_text", lexicon)
        .filter(F.col("valence").isNotNull())
        .groupBy(*KEY_COLUMNS, "word")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_if("negated").alias("n_negated"),
            F.sum("contribution").alias("sum"),
        )
        .groupBy("subreddit", "word")
        .agg(
            F.sum("n_uses").alias("n_uses"),
            F.count("*").alias("n_comments"),
            F.sum("n_negated").alias("n_negated"),
            F.sum("sum").alias("total_contribution"),
        )
    )


def build_author_profiles(
    posts: DataFrame, comments: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Summarize each author's activity, most active forum and mean sentiment score."""
    titles = posts.select(
        "author",
        *KEY_COLUMNS,
        F.lit(True).alias("is_post"),
        F.col("title").alias("text"),
    )
    bodies = comments.select(
        "author",
        *KEY_COLUMNS,
        F.lit(False).alias("is_post"),
        F.col("body").alias("text"),
    )
    texts = titles.unionByName(bodies).filter(F.col("author").isNotNull())
    author_forum_stats = (
        score_raw_text(texts, "text", lexicon)
        .groupBy("author", "subreddit")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_post").alias("n_posts"),
            F.min("api_timestamp").alias("first_seen"),
            F.max("api_timestamp").alias("last_seen"),
            F.sum("sentiment_score").alias("score_total"),
            F.count("sentiment_score").alias("n_scored"),
        )
    )
    return author_forum_stats.groupBy("author").agg(
        F.sum("n_posts").alias("n_posts"),
        F.sum(F.col("n_rows") - F.col("n_posts")).alias("n_comments"),
        F.count("*").alias("n_forums"),
        F.min(F.struct(-F.col("n_rows"), "subreddit"))["subreddit"].alias("home_forum"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.try_divide(F.sum("score_total"), F.sum("n_scored")).alias("mean_sentiment"),
    )


def compute_audience_overlap(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute audience sizes, overlap and Jaccard similarity for each pair of forums that share an author.

    To avoid enumerating every pair of an author's forums, memberships are encoded as bitmasks, one per block
    of 64 forums. Each forum then sums its authors' masks by bit position.
    """
    memberships = materialize(_get_forum_memberships(posts, comments))
    forum_no = F.col("forum_no")
    block = F.col("block")
    row_index = F.row_number().over(Window.orderBy("subreddit")) - 1
    forums = broadcast_if_small(
        materialize(
            memberships.groupBy("subreddit").count().withColumn("forum_no", row_index)
        )
    )
    author_forums = memberships.join(forums, "subreddit").select("author", forum_no)

    forum_block = F.floor(forum_no / _MASK_BITS)
    forum_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), forum_no % _MASK_BITS
    )
    masks = author_forums.groupBy("author", forum_block.alias("block")).agg(
        F.bit_or(forum_bit).alias("mask")
    )
    bit_totals = F.array(
        *(F.expr(f"sum(getbit(mask, {bit}))") for bit in range(_MASK_BITS))
    )
    overlap_counts = (
        author_forums.join(masks, "author")
        .filter(block >= forum_block)
        .groupBy(forum_no.alias("no_a"), block)
        .agg(bit_totals.alias("totals"))
        .select("no_a", block, F.posexplode("totals").alias("bit", "n_shared"))
        .withColumn("no_b", block * _MASK_BITS + F.col("bit"))
        .filter((F.col("n_shared") > 0) & (F.col("no_b") > F.col("no_a")))
    )
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return (
        overlap_counts.join(forums.toDF("forum_a", "n_a", "no_a"), "no_a")
        .join(forums.toDF("forum_b", "n_b", "no_b"), "no_b")
        .select(
            "forum_a", "forum_b", "n_a", "n_b", "n_shared", jaccard.alias("jaccard")
        )
    )


def compute_author_pagerank(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute author PageRank, treating each comment as an edge from the commenter to the post's author."""
    edges = materialize(
        _build_reply_edges(posts, comments)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    reply_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("n_replies")
    )
    ranked = (
        page_rank(edges).join(reply_counts, "node", "left").fillna(0, ["n_replies"])
    )
    return ranked.select(
        F.col("node").alias("author"), "n_replies", F.col("rank").alias("influence")
    )


def find_reply_components(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Find the connected components of each forum's reply graph, labelled by their smallest author name."""
    endpoint_cols = {"a": "source", "b": "target"}
    edges = _build_reply_edges(posts, comments).select(
        *(
            F.struct("subreddit", F.col(author_col).alias("author")).alias(endpoint)
            for endpoint, author_col in endpoint_cols.items()
        )
    )
    nodes = _get_forum_memberships(posts, comments).select(
        F.struct("subreddit", "author").alias("node")
    )
    labelled_nodes = materialize(
        nodes.join(connected_components(edges), "node", "left").select(
            "node.*", F.coalesce("component", "node")["author"].alias("label")
        )
    )
    components = labelled_nodes.groupBy("label", "subreddit").agg(
        F.min("author").alias("circle"), F.count("*").alias("circle_size")
    )
    return lookup_join(labelled_nodes, components, ["label", "subreddit"]).drop("label")


def _get_thread_root_posts(posts: DataFrame) -> DataFrame:
    """Return the timestamp and author of each thread's root post."""
    return (
        posts.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("submission_id"), "subreddit")
        .agg(
            F.min("api_timestamp").alias("api_timestamp"),
            F.min_by("author", "api_timestamp").alias("author"),
        )
    )


def _build_reply_edges(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Build per-thread edges from commenter to post author, weighted by comment count, excluding self-loops."""
    commenters = (
        comments.dropna(subset=["submission_id", "author"])
        .groupBy(*THREAD_KEY, F.col("author").alias("source"))
        .agg(F.count("*").alias("weight"))
    )
    post_authors = _get_thread_root_posts(posts).select(
        *THREAD_KEY, F.col("author").alias("target")
    )
    return lookup_join(commenters, post_authors, THREAD_KEY).filter(
        F.col("source") != F.col("target")
    )


def _get_forum_memberships(posts: DataFrame, comments: DataFrame) -> DataFrame:
    columns = ["subreddit", "author"]
    return (
        posts.select(columns).unionByName(comments.select(columns)).dropna().distinct()
    )
