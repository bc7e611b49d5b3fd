"""Registry of named streaming jobs and their input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from forumpulse.kinds import KINDS, ContentKind
from forumpulse.sources.tables import InputTables
from forumpulse.store.catalog import Store
from forumpulse.streaming import counters, ingest, sentiment, threads


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job's start function, streaming sources and static lookup tables.

    ``text_work`` marks jobs whose first stage parses or cleans text and benefits from running on all cores.
    """

    starter: Callable[..., StreamingQuery]
    sources: tuple[str, ...]
    lists: tuple[str, ...] = ()
    kind: ContentKind | None = None
    text_work: bool = False

    def start(
        self,
        store: Store,
        inputs: InputTables,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream. Without ``every``, it processes the available files and stops."""
        kind_args = [self.kind] if self.kind else []
        source_dfs = [
            inputs.stream(name, files_per_batch, self.text_work)
            for name in self.sources
        ]
        lookups = [
            inputs.stop_words() if name == "stop_words" else inputs[name]
            for name in self.lists
        ]
        return self.starter(store, *kind_args, *source_dfs, *lookups, every=every)


def _build_stream_specs(kind: ContentKind) -> dict[str, StreamSpec]:
    return {
        f"ingest-{kind}s": StreamSpec(
            ingest.start_ingest, (kind.pulls,), ("tracked_forums",), kind
        ),
        f"score-{kind}s": StreamSpec(
            sentiment.start_scoring, (kind.items,), ("lexicon",), kind
        ),
        f"average-{kind}s": StreamSpec(
            sentiment.start_averaging, (kind.scores,), (), kind
        ),
        f"live-{kind}s": StreamSpec(
            sentiment.start_live_flow,
            (kind.pulls,),
            ("tracked_forums", "lexicon"),
            kind,
        ),
    }


STREAMS = {
    **{
        name: spec for kind in KINDS for name, spec in _build_stream_specs(kind).items()
    },
    "landing": StreamSpec(
        ingest.start_landing, ("landed_lines",), ("tracked_forums",), text_work=True
    ),
    "sliding-sentiment": StreamSpec(
        sentiment.start_sliding_sentiment, ("comment_scores",)
    ),
    "hourly-activity": StreamSpec(
        counters.start_hourly_activity, ("comment_pulls",), ("tracked_forums",)
    ),
    "word-counts": StreamSpec(
        counters.start_word_counts, ("forum_posts",), ("stop_words",), text_work=True
    ),
    "early-replies": StreamSpec(
        threads.start_early_replies, ("forum_posts", "forum_comments")
    ),
    "thread-bursts": StreamSpec(
        threads.start_bursts, ("forum_comments",), ("lexicon",), text_work=True
    ),
}
