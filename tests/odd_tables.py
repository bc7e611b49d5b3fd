"""A small data set in which the odd cases are the rule. All of it is made up for the tests, broken text too."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import BASE_TIMESTAMP

LEXICON = [
    {"word": word, "valence": valence, "boost": boost, "negates": negates}
    for word, valence, boost, negates in [
        ("good", 1.9, None, False),
        ("great", 3.1, None, False),
        ("kind", 2.4, None, False),
        ("bad", -2.5, None, False),
        ("doubt", -1.5, None, False),
        ("meh", 0.0, None, False),
        ("k", 1.0, None, False),
        ("very", None, 0.293, False),
        ("so", None, 0.293, False),
        ("slightly", None, -0.293, False),
        ("super", 0.5, 0.293, False),
        ("not", None, None, True),
        ("never", None, None, True),
        ("without", None, None, True),
        ("dont", None, None, True),
        ("no", -0.9, None, True),
    ]
]
STOP_WORDS = [
    {"word": word} for word in ("the", "a", "is", "not", "but", "very", "don't")
]

TRACKED_FORUMS = ["main", "Main", "007", "a/b=c %20", "ünï 竹", "quiet"]
FORUMS = [
    *["main"] * 6,
    *TRACKED_FORUMS[:-1],
    "",
    "main ",
    "__HIVE_DEFAULT_PARTITION__",
    "untracked",
]
AUTHORS = [
    None,
    "",
    "bot",
    "bot",
    "bot",
    "Bot",
    "ann",
    "bo",
    "cy",
    "di",
    "é",
    "😀",
    "￮",
]
IDS = [None, "", "hot", "hot", "hot", "HOT", *(f"p{i}" for i in range(12))]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "[deleted]",
    "Don't [link\nx] [a] b",
    "x\ry [a\rb] <i\rj>",
    "http://a.example/c?d=1 seewww.x.example z http:// www.",
    "m² ™ ℝ ﬁne Ⅷ ½ naïve İstanbul ΟΔΟΣ Straße Łódź",
    "<<b>>> hi </b>>> <a href=http://x.example>kept",
    "a_b snake_case 3rd covid19 v2.0",
    "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~",
    "http://x\x1cy zz",
    "[[a]b] <a<b>c> ［wide］ ＜wide＞",
    "😀 :) GREAT!!! ｇｏｏｄ 𝐆𝐎𝐎𝐃",
    "the\tgood  is\x0bbad \x1f a\x00b   \xa0",
    'he said "no", twice\\\r\nand "left"\\',
]
_WORDS = [entry["word"] for entry in LEXICON + STOP_WORDS] + [
    "spark",
    "table",
    "query",
    "x",
    "Café",
    "\n",
    "",
]

# Timestamps cluster around the boundaries of the dashboard range, rolling windows, inactivity gaps and reply windows.
_BASE_TIMESTAMPS = [
    datetime(2023, month, day, tzinfo=UTC)
    for month, day in ((5, 21), (6, 1), (6, 10), (6, 30))
]
_BASE_TIMESTAMPS += [
    BASE_TIMESTAMP,
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(2020, 2, 29, 23, tzinfo=UTC),
]
_OFFSET_SECONDS = [
    0,
    1,
    -1,
    600,
    601,
    1800,
    3600,
    18000,
    18001,
    -18000,
    -18001,
    86400,
    172800,
]
_OFFSET_MILLIS = [0, 0, 0, 1, 500, 999]

_NUMBER_CELLS = [
    None,
    "",
    "12",
    "12.0",
    " 7 ",
    "+3",
    "-2.9",
    "-0.5",
    "1,204",
    "n/a",
    "1e3",
    "12.",
    ".5",
    "٣",
    "7\n",
]
_NUMBER_CELLS += ["2147483647.9", "2147483648", "-2147483648", "0000000000000012"]
_MALFORMED_JSON_LINES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "12",
    '[{"id": "a"}]',
    '{"id": "a',
    "<html>busy</html>",
]
_MALFORMED_JSON_LINES += [
    '{"id": "a"} x',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{}',
    "{'id': 'a'}",
    '{"id": "a"}]',
]
_MISMATCHED_TYPE_VALUES = [
    None,
    "12",
    "",
    12,
    12.0,
    2**31,
    True,
    [],
    [{"name": "x"}],
    {},
    {"name": 5},
    1.7e12,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_text() -> str | None:
        sentence = " ".join(rng.choices(_WORDS, k=rng.randint(1, 9)))
        return choice(
            [
                None,
                choice(EDGE_CASE_TEXTS),
                "same old spark table",
                sentence,
                sentence,
                sentence,
            ]
        )

    def random_timestamp() -> datetime:
        return choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=choice(_OFFSET_SECONDS), milliseconds=choice(_OFFSET_MILLIS)
        )

    def random_count() -> int | None:
        return choice([None, 0, 1, 1, 2, 5, -3, 99, 103, 2**31 - 1])

    def make_base_fields(kind: str) -> dict:
        common_fields = {
            "id": choice(IDS),
            "name": choice([None, "", "n1"]),
            "over_18": choice([None, True, False]),
        }
        if kind == "post":
            text_fields = {
                "title": random_text(),
                "selftext": random_text(),
                "url": choice([None, "", "https://forum.example/1"]),
            }
            return (
                common_fields
                | text_fields
                | {"num_comments": random_count(), "score": random_count()}
            )
        return common_fields | {
            "id": choice([*IDS, f"c{rng.randrange(400)}"]),
            "body": random_text(),
            "permalink": choice([None, "/c"]),
        }

    def make_stored_rows(kind: str, max_rows: int) -> list[dict]:
        keys = dict.fromkeys(
            (choice(FORUMS), random_timestamp()) for _ in range(max_rows)
        )
        return [
            make_base_fields(kind)
            | {
                "uuid": f"{kind}-{i}",
                "subreddit": forum,
                "api_timestamp": created_at,
                "author": choice(AUTHORS),
            }
            | (
                {
                    "submission_id": choice(IDS),
                    "upvotes": random_count(),
                    "downvotes": random_count(),
                }
                if kind == "comment"
                else {}
            )
            for i, (forum, created_at) in enumerate(keys)
        ]

    def make_score_rows(kind: str, items: list[dict]) -> list[dict]:
        uids = {(choice(FORUMS), random_timestamp()): f"orphan-{i}" for i in range(10)}
        for item in rng.sample(items, len(items) * 2 // 3):
            uids[item["subreddit"], item["api_timestamp"]] = (
                choice(["", "", "", "stale-"]) + item["uuid"]
            )
        values = [None, 0.0, -0.0, 0.3, -0.3, 1.0, -1.0, 0.4404, -0.5423]
        return [
            {
                f"{kind}_uid": uid,
                "subreddit": forum,
                "api_timestamp": created_at,
                "sentiment_score_title": choice(values),
            }
            for (forum, created_at), uid in uids.items()
        ]

    def make_api_record(kind: str) -> dict:
        def make_nullable_struct(name: str, values: list) -> dict | None:
            return {name: choice(values)} if rng.random() < 0.9 else None

        edge_case_timestamp = choice(
            [
                None,
                -1.0,
                1.7e12,
                253402300799.0,
                BASE_TIMESTAMP.timestamp() + 0.0005,
                BASE_TIMESTAMP.timestamp(),
            ]
        )
        fields = make_base_fields(kind) | {
            "author": make_nullable_struct("name", AUTHORS),
            "subreddit": make_nullable_struct("display_name", [None, *FORUMS]),
            "created_utc": (
                random_timestamp().timestamp()
                if rng.random() < 0.7
                else edge_case_timestamp
            ),
        }
        if kind == "comment":
            fields |= {
                "submission": make_nullable_struct("id", IDS),
                "ups": random_count(),
                "downs": random_count(),
            }
        return fields

    def make_pull_rows(kind: str) -> list[dict]:
        rows = []
        for i in range(200):
            row = rows[-1] if rows and rng.random() < 0.2 else make_api_record(kind)
            row = row | {
                "record_no": i * 30_011,
                "pulled_at": BASE_TIMESTAMP + timedelta(hours=6 * (i // 20)),
            }
            row["upvote_ratio"] = choice([None, float("nan"), 0.0, 0.5, 0.93, 1.0])
            rows.append(row | {"created_utc": float("nan")} if i % 50 == 0 else row)
        rows += rng.choices(rows, k=30)
        return rng.sample(rows, len(rows))

    def make_archive_row(index: int) -> dict:
        edge_case_timestamp = choice(
            [
                *_NUMBER_CELLS,
                "2023-06-15",
                "1686787200000",
                "1686787200.0005",
                "1686787200.00049999999",
            ]
        )
        return {
            "line_no": index * 3,
            "id": choice(IDS),
            "num_comments": choice(_NUMBER_CELLS),
            "author": choice(AUTHORS),
            "title": random_text(),
            "post": random_text(),
            "subreddit": choice([None, *FORUMS]),
            "score": choice(_NUMBER_CELLS),
            "created_timestamp": (
                str(random_timestamp().timestamp())
                if rng.random() < 0.6
                else edge_case_timestamp
            ),
            "full_link": choice([None, "", "https://forum.example/2"]),
        }

    def make_landed_row(index: int) -> dict:
        kind = choice(["post", "comment"])
        fields = make_api_record(kind) | {"flair": {"ids": [1, {"id": "inner"}]}}
        fields[choice(list(fields))] = choice(_MISMATCHED_TYPE_VALUES)
        shuffled = dict(rng.sample(list(fields.items()), len(fields) - choice([0, 1])))
        line = json.dumps(shuffled, ensure_ascii=choice([True, False]))
        payload = (
            _MALFORMED_JSON_LINES[index]
            if index < len(_MALFORMED_JSON_LINES)
            else choice([line, line, f" {line}\t"])
        )
        return {"line_no": index * 2, "kind": kind, "payload": payload}

    posts = make_stored_rows("post", 220)
    comments = make_stored_rows("comment", 400)
    return {
        "forum_posts": posts,
        "forum_comments": comments,
        "post_scores": make_score_rows("post", posts),
        "comment_scores": make_score_rows("comment", comments),
        "post_pulls": make_pull_rows("post"),
        "comment_pulls": make_pull_rows("comment"),
        "post_archive": [make_archive_row(i) for i in rng.sample(range(160), 160)],
        "landed_lines": [make_landed_row(i) for i in range(240)],
        "tracked_forums": [{"subreddit": forum} for forum in TRACKED_FORUMS],
        "lexicon": LEXICON,
        "stop_words": STOP_WORDS,
    }
