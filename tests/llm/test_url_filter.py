from __future__ import annotations

import random

import pytest

from forumpulse.llm.url_filter import evaluate_urls, build_url_index
from tests.llm.support import with_clashing_columns
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"segment_bytes": 500},
        {"key_bits": 3, "segment_bytes": 5_000},
        {"max_bytes": 0},
    ],
    ids=["one segment", "many segments", "colliding keys", "too large to copy"],
)
def test_blocklist_matches_brute_force(spark, options):
    rng = random.Random(0)

    def generate_address(n_labels: int, n_path_segments: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "c", "dé", "e", "f", "g"], k=n_labels)
        return ".".join([*labels, "test"]), "".join(
            f"/{rng.choice(['x', 'xy', 'z'])}" for _ in range(n_path_segments)
        )

    blocklist_rows = [
        generate_address(rng.randint(2, 3), rng.randint(0, 2)) for _ in range(150)
    ]
    addresses = [
        generate_address(rng.randint(1, 4), rng.randint(0, 3)) for _ in range(600)
    ]
    blocklist_df = with_clashing_columns(
        create_df(spark, "host string, path string", blocklist_rows)
    )
    index = build_url_index(create_df(spark, RULE_SCHEMA, []), blocklist_df, **options)
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        (
            (page_id, f"https://{host}{path}?q")
            for page_id, (host, path) in enumerate(addresses)
        ),
    )

    rows = collect_sorted_tuples(evaluate_urls(with_clashing_columns(pages_df), index))
    for (host, path), (_, *parsed, rule, verdict, entry) in zip(
        addresses, rows, strict=True
    ):
        matches = {
            domain + path_prefix
            for domain, path_prefix in blocklist_rows
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        }
        assert (parsed, rule, verdict) == (
            [host, path],
            None,
            "block" if matches else "allow",
        )
        assert (
            (entry in matches and len(entry) == max(map(len, matches)))
            if matches
            else entry is None
        )
    assert 100 < sum(verdict == "block" for *_, verdict, _ in rows) < 500


def test_rules_override_blocklist_and_edge_case_rules_are_handled(spark):
    rules = [
        ("A.test", "open", "allow"),
        ("b.test", None, "allow"),
        ("b.test", "", "block"),
        (None, "/", "block"),
    ]
    rules += [
        ("", "", "block"),
        ("c.test", "", "perhaps"),
        ("x.d.test", "/", "allow"),
        ("d.test", "/ab", "block"),
    ]
    blocklist_df = create_df(
        spark,
        "host string, path string",
        [("a.test", None), ("a.test", None), (None, None)],
    )
    urls = [
        "//a.test/open/1",
        "//a.test/shut",
        "//b.test",
        "//c.test/",
        "//x.d.test/abc",
        "//",
    ]
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        ((page_id, f"http:{url}") for page_id, url in enumerate(urls)),
    )
    verdicts_df = evaluate_urls(
        pages_df, build_url_index(create_df(spark, RULE_SCHEMA, rules), blocklist_df)
    )
    assert [row[3:] for row in collect_sorted_tuples(verdicts_df)] == [
        ("a.test/open", "allow", "a.test"),
        (None, "block", "a.test"),
        ("b.test", "block", None),
        (None, "allow", None),
        ("d.test/ab", "block", None),
        (None, "allow", None),
    ]
    assert "Exchange" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_index_allows_all_urls(spark):
    verdicts_df = evaluate_urls(
        create_df(spark, PAGE_SCHEMA, [(1, "https://a.test/")]),
        build_url_index(create_df(spark, RULE_SCHEMA, [])),
    )
    assert collect_sorted_tuples(verdicts_df) == [
        (1, "a.test", "/", None, "allow", None)
    ]
