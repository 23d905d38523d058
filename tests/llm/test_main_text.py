"""Tests for suffix arrays, HTML parsing and template detection on synthetic sites."""

import html
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.html_blocks import FURNITURE, extract_visible_blocks
from playlake.llm.main_text import extract_main_text
from playlake.llm.queries import page_texts
from playlake.llm.suffix_array import find_repeated_runs, build_suffix_array
from tests.llm.made_up import generate_text
from tests.support import assert_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


@settings(max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5))
def test_suffix_array_is_sorted_and_finds_all_repeated_runs(tokens, length):
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )
    runs = [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
    starts, run_ids = find_repeated_runs(np.array(tokens, np.uint64), length)
    assert sorted(starts) == [i for i, run in enumerate(runs) if Counter(runs)[run] > 1]
    repeated_runs = [runs[i] for i in starts]
    assert (
        len(set(zip(repeated_runs, run_ids)))
        == len(set(run_ids))
        == len(set(repeated_runs))
    )


# The markup is synthetic, and much of it is intentionally malformed.
@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>a <b>b</b>c\n d<br>e<p>&lt;&#233;&amp;amp; 1 < 2",
            ["a bc d e", "<é&amp; 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>c -->a<svg/>b<svg>c</svg>",
            ["ab"],
        ),
        (
            "<p title='a>b' class=ad>buy<p>text<ul><li class='menu'>m<li>item</ul><p hidden>h",
            ["text", "item"],
        ),
        (
            "<body class='has-sidebar'><div id=comments><p>c</div><div class='shadow heading'>text</div>",
            ["text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>About</a></div><p>See <a href=x>this</a> page.",
            ["See this page."],
        ),
        (
            "<article><header><h1>t</h1><p>by</header>a<article>reply</article><footer>f</footer>b",
            ["t", "a", "b"],
        ),
        ("<form><input><main><p>text</main><p>Sign up</form>", ["text"]),
        ("</div></p>a<div><p>b</div>c<p class='never closed", ["a", "b", "c"]),
        (f"&#{'9' * 5_000};&#{'0' * 5_000}65;", ["�A"]),
    ],
    ids=range(9),
)
def test_parses_markup_like_a_browser(markup, expected):
    assert [
        block.text
        for block in extract_visible_blocks(markup)
        if block.zone != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<div>",
        "</div>",
        "<p><b>",
        "&#1",
        "<a =  ",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_visible_blocks(piece * 50_000)
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize(
    "bytes_per_array", [1 << 20, 45_000], ids=["whole host", "host in parts"]
)
def test_detects_boilerplate_by_repetition_without_semantic_markup(
    cluttered, bytes_per_array
):
    menu = generate_text(-1, 9)
    notice = generate_text(2_000, 20)
    quotation = generate_text(3_000, 30)
    rows, expected = [], []
    for page_id in range(60):
        content = [
            generate_text(100 + page_id, 40),
            *[quotation] * (page_id % 10 == 0),
            generate_text(200 + page_id, 40),
        ]
        paragraphs = "".join(
            f"<p>{text}" for text in (content[0], notice, *content[1:])
        )
        advert = f"<div><p>{generate_text(1_000 + page_id % 3, 15)}</div>"
        rows.append(
            (
                page_id,
                f"https://site.example/{page_id}",
                f"<div>{menu}</div><div>{paragraphs}</div>{advert}",
            )
        )
        expected.append((page_id, "\n\n".join(content)))
    rows.append((99, "https://other.example/", f"<p>{notice}"))
    extracted = extract_main_text(
        cluttered(PAGES_SCHEMA, rows), bytes_per_array=bytes_per_array
    )
    assert_rows(extracted.select("page_id", "text"), *expected, (99, notice))


@pytest.mark.parametrize(
    "bytes_per_array", [1 << 20, 12_000], ids=["whole host", "host in parts"]
)
def test_removes_notice_shared_by_two_pages_regardless_of_partitioning(
    cluttered, bytes_per_array
):
    rows, expected = [], []
    for page_id in range(120):
        story, caption = generate_text(100 + page_id, 60), generate_text(
            500 + page_id, 12
        )
        notice = f"{generate_text(1_000 + page_id // 2, 20)} offer{page_id}"
        markup = "".join(f"<div><p>{text}</div>" for text in (story, caption, notice))
        rows.append((page_id, f"https://site.example/{page_id}", markup))
        expected.append((page_id, f"{story}\n\n{caption}"))
    extracted = extract_main_text(
        cluttered(PAGES_SCHEMA, rows), bytes_per_array=bytes_per_array
    )
    assert_rows(extracted.select("page_id", "text"), *expected)


@pytest.mark.parametrize(
    "bytes_per_array", [2_000, 20_000], ids=["a page to a part", "four pages to a part"]
)
def test_template_detection_uses_all_pages_of_a_host(cluttered, bytes_per_array):
    notice = generate_text(2_000, 20)
    script = f"<script>{'x' * 4_000}</script>"
    # Host, HTML tag, page count, pages with the notice, and whether the notice counts as template text.
    sites = [
        ("everywhere", "article", 40, 40, True),
        ("at-the-share", "article", 20, 12, True),
        ("below-the-share", "div", 20, 11, False),
        ("at-the-minimum", "article", 5, 5, True),
        ("below-the-minimum", "article", 5, 4, False),
        ("no-article", "div", 3, 2, True),
    ]
    rows, expected = [], []
    for host, tag, num_pages, num_with_notice, is_template in sites:
        for page_id in range(num_pages):
            url = f"https://{host}.example/{page_id}"
            blocks = [
                generate_text(page_id, 40),
                *[notice] * (page_id < num_with_notice),
            ]
            rows.append(
                (page_id, url, f"{script}<{tag}><p>{'<p>'.join(blocks)}</{tag}>")
            )
            expected.append((url, blocks[0] if is_template else "\n\n".join(blocks)))
    extracted = extract_main_text(
        cluttered(PAGES_SCHEMA, rows), bytes_per_array=bytes_per_array
    )
    assert_rows(extracted.select("url", "text"), *expected)


@pytest.mark.parametrize(
    "bytes_per_array", [1 << 20, 200], ids=["whole host", "host in parts"]
)
def test_detects_duplicate_pages_and_teasers_regardless_of_partitioning(
    cluttered, bytes_per_array
):
    duplicate_text = generate_text(1, 50)
    teaser = generate_text(2, 15)
    notice = generate_text(3, 20)
    first, second, third = (generate_text(seed, 60) for seed in (4, 5, 6))
    # Most of the host's pages are duplicates, but template detection uses only the five with unique text.
    pages = [
        *[(f"<p>{duplicate_text}<p>{notice}", duplicate_text, 2)] * 12,
        (f"<p>{first}<p>{teaser}<p>{notice}", f"{first}\n\n{teaser}", 2),
        (f"<div><p>{second}<p>{notice}</div><div><p>{teaser}</div>", second, 2),
        (f"<p>{third}<p>{notice}", third, 1),
        (f"<p>{generate_text(7, 30)}", generate_text(7, 30), 0),
        ("<p>short", "short", 0),
        (None, "", 0),
    ]
    rows = [
        (page_id, "https://site.example", page[0]) for page_id, page in enumerate(pages)
    ]
    extracted = extract_main_text(
        cluttered(PAGES_SCHEMA, rows), bytes_per_array=bytes_per_array
    )
    expected = ((page_id, *page[1:]) for page_id, page in enumerate(pages))
    assert_rows(extracted.select("page_id", "text", "repeated_blocks"), *expected)


def test_sample_page_output_is_independent_of_partition_size(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    expected = collect_rows(extract_main_text(pages, bytes_per_array=1 << 30))
    assert_rows(extract_main_text(pages, bytes_per_array=10_000), *expected)


def test_returns_one_row_per_page_and_preserves_duplicate_page_text(cluttered):
    long_text = generate_text(0, 100_000)
    duplicate_text = generate_text(1, 50)
    pages = [
        (1, None, None, ""),
        (None, "junk", "", ""),
        (2, "https://a.example", "<nav>only a menu</nav>", ""),
        (
            3,
            "https://a.example",
            f"<div>teaser</div><article><p>{long_text}<p>🎧</article>",
            f"{long_text}\n\n🎧",
        ),
        (
            6,
            "https://a.example",
            "<p>advert<div><h1>t</h1><div><p>a b c</div></div><p>reply",
            "t\n\na b c",
        ),
        (
            7,
            "https://a.example",
            "<section><h1>t</h1><p>one two</section><section><p>end",
            "t\n\none two\n\nend",
        ),
        *[
            (
                4,
                "https://b.example",
                f"<article>{duplicate_text}</article>",
                duplicate_text,
            )
        ]
        * 7,
        *[(5, "https://c.example", f"<p>{duplicate_text}", duplicate_text)] * 7,
    ]
    extracted = extract_main_text(
        cluttered(PAGES_SCHEMA, [page[:3] for page in pages])
    ).drop("repeated_blocks")
    assert_rows(
        extracted, *((page_id, url, text, len(text)) for page_id, url, _, text in pages)
    )


def test_empty_input_returns_no_rows(cluttered):
    assert_rows(extract_main_text(cluttered(PAGES_SCHEMA, [])))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<br?>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = collect_rows(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    extracted = page_texts(spark, sample_dir).select("page_id", "text")
    assert_rows(
        extracted,
        *((page_id, extract_article_text(markup)) for page_id, _, markup in pages),
    )
