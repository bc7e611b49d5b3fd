"""Test that every named query with an exact result matches its reference SQL on every dataset."""

from __future__ import annotations

import pytest

from forumpulse.plans import (
    audits,
    audits_sql,
    community,
    community_sql,
    exploration,
    exploration_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    sentiment,
    sentiment_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.support import DATA_SETS, assert_matches_sql

pytestmark = pytest.mark.side_by_side

REFERENCE_SQL = {
    ingest.create_store_tables: ingest_sql.STORE_COLUMNS,
    ingest.ingest_run: ingest_sql.INGEST_SUMMARY,
    ingest.ingest_rejects: ingest_sql.REJECTED_RECORDS,
    ingest.ingest_unseen_comments: ingest_sql.UNSEEN_COMMENTS,
    ingest.read_landed_posts: ingest_sql.LANDED_POSTS,
    ingest.read_landed_comments: ingest_sql.LANDED_COMMENTS,
    ingest.export_comments_by_forum: ingest_sql.COMMENT_TOTALS,
    sentiment.score_comment_text: sentiment_sql.COMMENT_SENTIMENT,
    sentiment.score_new_posts: sentiment_sql.UPDATED_POST_SCORES,
    sentiment.score_new_comments: sentiment_sql.UPDATED_COMMENT_SCORES,
    sentiment.sentiment_run: sentiment_sql.UPDATED_SCORES_WITH_AVERAGES,
    sentiment.refresh_changed_averages: sentiment_sql.REFRESHED_AVERAGES,
    sentiment.rescore_all_posts: sentiment_sql.RESCORING_CHANGES,
    sentiment.repair_store: sentiment_sql.REPAIRED_ROWS,
    sentiment.pulls_to_dashboard: sentiment_sql.PANELS_AFTER_PULLS,
    series.dashboard_post_series: series_sql.POST_PANEL,
    series.dashboard_comment_series: series_sql.COMMENT_PANEL,
    series.dashboard_hourly_series: series_sql.HOURLY_COMMENT_PANEL,
    series.post_sentiment_rolling_10m: series_sql.TEN_MINUTE_MEANS,
    series.align_post_and_comment_series: series_sql.ALIGNED_SERIES,
    series.sentiment_calendar_totals: series_sql.CALENDAR_TOTALS,
    series.negative_episodes: series_sql.NEGATIVE_EPISODES,
    series.unusual_sentiment_days: series_sql.DAILY_Z_SCORES,
    text.clean_post_text: text_sql.CLEAN_POST_TEXT,
    text.strip_stop_words: text_sql.BODIES_WITHOUT_STOP_WORDS,
    text.text_length_histogram: text_sql.LENGTH_HISTOGRAM,
    text.top_title_tokens: text_sql.TOP_TITLE_TOKENS,
    text.word_frequencies: text_sql.WORD_COUNTS,
    text.ngram_frequencies: text_sql.BIGRAM_COUNTS,
    text.forum_distinctive_words: text_sql.DISTINCTIVE_WORDS,
    text.trending_words: text_sql.TRENDING_WORDS,
    text.bigram_collocations: text_sql.COLLOCATIONS,
    exploration.explore_posts_report: exploration_sql.BAR_CHARTS,
    exploration.posts_per_forum: exploration_sql.POSTS_PER_FORUM,
    exploration.posts_per_period: exploration_sql.POSTS_PER_PERIOD,
    exploration.post_measure_density: exploration_sql.MEASURE_DENSITIES,
    exploration.post_engagement_pairs: exploration_sql.ENGAGEMENT_PAIRS,
    exploration.sentiment_engagement_correlation: exploration_sql.SENTIMENT_CORRELATIONS,
    exploration.newest_per_forum: exploration_sql.NEWEST_ROWS,
    exploration.title_sentiment_ranking: exploration_sql.TITLE_RANKING,
    exploration.most_positive_titles: exploration_sql.MOST_POSITIVE_TITLES,
    exploration.forum_mean_sentiment: exploration_sql.FORUM_MEANS,
    exploration.title_text_agreement: exploration_sql.TONE_PAIRS,
    exploration.archive_score_profile: exploration_sql.ARCHIVE_SCORE_PROFILE,
    exploration.archive_text_profile: exploration_sql.ARCHIVE_TEXT_PROFILE,
    audits.scoring_backlog: audits_sql.SCORING_BACKLOG,
    audits.stale_score_audit: audits_sql.STALE_SCORES,
    audits.key_collision_audit: audits_sql.KEY_COLLISIONS,
    audits.comment_coverage: audits_sql.COMMENT_COVERAGE,
    audits.lookup_posts: audits_sql.POST_LOOKUPS,
    audits.post_vote_estimates: audits_sql.VOTE_ESTIMATES,
    audits.post_change_history: audits_sql.POST_VERSIONS,
    audits.lexicon_coverage: audits_sql.LEXICON_COVERAGE,
    audits.listing_headroom: audits_sql.LISTING_HEADROOM,
    audits.pull_delays: audits_sql.PULL_DELAYS,
    audits.comment_edit_shifts: audits_sql.EDIT_SHIFTS,
    community.thread_sentiment: community_sql.THREAD_SENTIMENT,
    community.sentiment_by_word: community_sql.SENTIMENT_BY_WORD,
    community.author_profiles: community_sql.AUTHOR_PROFILES,
    community.forum_audience_overlap: community_sql.AUDIENCE_OVERLAP,
    community.reply_circles: community_sql.REPLY_CIRCLES,
    models.lexicon_expansion: models_sql.SUGGESTED_VALENCES,
    streams.stream_landed_lines: streams_sql.LANDING_OUTCOMES,
    streams.stream_score_comments: sentiment_sql.UPDATED_COMMENT_SCORES,
    streams.stream_rolling_sentiment: sentiment_sql.POST_AVERAGES,
    streams.stream_pulls_to_averages: streams_sql.PULLED_SCORES_WITH_AVERAGES,
    streams.stream_sliding_sentiment: streams_sql.SLIDING_WINDOWS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_word_counts: streams_sql.TITLE_WORDS_PER_FORUM,
    streams.stream_early_replies: streams_sql.EARLY_REPLIES,
    streams.stream_thread_bursts: streams_sql.THREAD_BURSTS,
}

# These queries generate a new UUID for each written row, so their reference SQL omits that column.
REFERENCE_SQL_WITHOUT_UUID = {
    ingest.ingest_posts: ingest_sql.POSTS_AFTER_INGEST,
    ingest.ingest_comments: ingest_sql.COMMENTS_AFTER_INGEST,
    ingest.ingest_landed_posts: ingest_sql.POSTS_AFTER_LANDED_INGEST,
    ingest.ingest_landed_comments: ingest_sql.COMMENTS_AFTER_LANDED_INGEST,
    sentiment.post_sentiment_rolling_5h: sentiment_sql.POST_AVERAGES,
    sentiment.comment_sentiment_rolling_5h: sentiment_sql.COMMENT_AVERAGES,
    streams.stream_ingest_posts: ingest_sql.POSTS_AFTER_INGEST,
}


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dirs, query, data):
    assert_matches_sql(
        query(spark, data_dirs[data]), REFERENCE_SQL[query], data_dirs[data]
    )


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_WITHOUT_UUID, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_and_has_unique_uuids(
    spark, data_dirs, query, data
):
    result_df = query(spark, data_dirs[data])
    assert_matches_sql(
        result_df.drop("uuid"), REFERENCE_SQL_WITHOUT_UUID[query], data_dirs[data]
    )
    uuids = [row.uuid for row in result_df.select("uuid").collect()]
    assert None not in uuids
    assert len(set(uuids)) == len(uuids)
