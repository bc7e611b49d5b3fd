from __future__ import annotations

import pytest

from forumpulse.llm.queries import PSEUDONYM_KEY_CONF
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTP://WWW.Example.COM/en/page",
    "https://a.www.example.com/en/",
    "https://awww.example.com/en/x?y=/z#top",
    "https://example.com/EN/",
    "https://example.com/en",
    "https://example.com",
    "https://example.com?next=/en/",
    "https://notexample.com/en/",
    "https://example.com:8080/en/",
    "https://example.com./en/",
    "https://net/es/",
    "https://Ä.net/fr/é\n",
    "https://example.org/?from=https://example.com/en/",
    f"https://{'a.' * 5_000}net/es/{'b/' * 5_000}",
]


@pytest.fixture(scope="session")
def corpus_dirs(spark, sample_dir, new_folder) -> dict[str, str]:
    spark.conf.set(PSEUDONYM_KEY_CONF, "made up for the tests")
    pages = [
        {"page_id": page_id, "url": url} for page_id, url in enumerate(EDGE_CASE_URLS)
    ]
    edge_case_dir = write_corpus(
        new_folder(),
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_TEXTS
        ],
        labels=[
            {"doc_id": 7, "quality": 1, "toxic": 0},
            {"doc_id": 8},
            {"quality": 0, "toxic": 1},
        ]
        * 2,
        benchmark=[
            {"item_id": 1},
            {"item_id": 2, "text": "..."},
            {"text": "an item that no document holds at all"},
        ],
        pages=[*pages, pages[4], {"url": EDGE_CASE_URLS[6]}],
    )
    return {
        "sample": sample_dir,
        "odd": edge_case_dir,
        "empty": write_corpus(new_folder()),
    }
