"""Tests for boilerplate line removal against hand-written examples and reference SQL."""

import pytest

from playlake.expected import expected_sql
from playlake.llm import tasks
from playlake.llm.lines import extract_host, remove_boilerplate_lines
from playlake.llm.queries import documents_without_boilerplate
from tests.comparison import assert_matches_sql
from tests.support import assert_rows


@pytest.mark.parametrize(
    "broadcast_rows", [tasks.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_removes_lines_above_per_site_frequency_threshold(
    documents, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tasks, "BROADCAST_ROWS", broadcast_rows)
    cases = [
        ("a", "menu\none\n\n menu\r", "one\n"),
        ("a", "half\n\nmenu", "half\n"),
        ("a", "half\nhalf\n\nmenu", "half\nhalf\n"),
        ("a", None, None),
        ("b", "menu\nrare here", "menu\nrare here"),
        ("b", "", ""),
        ("c", "alone", "alone"),
        *[(None, "only boilerplate", "")] * 2,
    ]
    docs = documents([(None, before, site) for site, before, _ in cases])
    cleaned = remove_boilerplate_lines(docs, ratio=0.5, min_pages=2)
    assert cleaned.columns == docs.columns
    expected = ((site, after, "extra") for site, _, after in cases)
    assert_rows(cleaned.select("source", "text", "_site"), *expected)


def test_removes_all_boilerplate_from_very_long_text(documents):
    boilerplate = "\n".join(f"line {i}" for i in range(30_000))
    cleaned = remove_boilerplate_lines(
        documents([(doc_id, f"{boilerplate}\nend {doc_id}") for doc_id in range(3)])
    )
    assert_rows(cleaned.select("text"), ("end 0",), ("end 1",), ("end 2",))


def test_supports_url_host_as_site_key(frame):
    urls = (
        "https://A.example/x",
        "http://me@a.example:80?q",
        "//a.example",
        "https://b.example/a.example",
        "junk",
        None,
    )
    docs = frame("url string, text string", *((url, "menu") for url in urls))
    cleaned = remove_boilerplate_lines(docs, extract_host("url"))
    assert_rows(
        cleaned, *((url, "" if i < 3 else "menu") for i, url in enumerate(urls))
    )


def test_empty_input_returns_no_rows(documents):
    assert_rows(remove_boilerplate_lines(documents([])))


def test_query_matches_reference_sql(spark, sample_dir):
    sql = expected_sql(documents_without_boilerplate)
    assert_matches_sql(
        documents_without_boilerplate(spark, sample_dir), sql, sample_dir
    )
