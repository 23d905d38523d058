"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host."""

from itertools import compress, pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from playlake.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_hashes,
    from_lists,
    mix64,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
    with_columns,
)
from playlake.llm.html_blocks import ARTICLE, FURNITURE, extract_visible_blocks
from playlake.llm.lines import extract_host
from playlake.llm.run_counts import (
    REPORT_SCHEMA,
    RunCounts,
    aggregate_reports,
    presence_counts,
    received,
    build_count_report,
)
from playlake.llm.suffix_array import find_repeated_runs
from playlake.llm.tasks import (
    Batches,
    broadcast_if_small,
    limit_arrow_batches,
    rebatch_by_bytes,
    store,
)
from playlake.llm.words import Words

# Text inside an article element is treated as template text only if it appears on at least this many pages.
MIN_PAGES_TO_OVERRIDE_ARTICLE = 5

# Size of the short hash space per byte of a host's HTML, chosen to keep collisions between runs rare.
_SHORT_HASHES_PER_BYTE = 8

_PARSED_SCHEMA = "page_id long, url string, host long, blocks binary, facts array<int>"
_BLOCK_FEATURES_TYPE = pa.list_(pa.int32())
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_chars long, repeated_blocks long"
)


def extract_main_text(
    pages: DataFrame,
    min_run: int = 6,
    template_share: float = 0.6,
    bytes_per_array: int = 2 << 20,
) -> DataFrame:
    """Return one row per page: page_id, url, text, n_chars and repeated_blocks (number of blocks the host repeats).

    Each page is tokenized into words and block boundaries. A host's token streams are concatenated, and a suffix
    array finds substrings of at least `min_run` tokens that occur on multiple pages. A block is repeated if these
    cover most of its words, and unique otherwise. A repeated block is boilerplate if

    - it appears on at least `template_share` of the host's pages that have unique text, or
    - its container has no unique block and is not the container with the most text.

    A quotation shared by two articles is therefore kept. Repetition cannot detect the menu of a single-page host,
    a one-off advert or a reader's comment, so blocks that the markup identifies as boilerplate are also removed.
    If a page has an article or main element, everything outside it is removed, as is everything outside the smallest
    element enclosing the title and the container with the most text. The remaining blocks are joined by blank lines.

    A host with more than `bytes_per_array` of HTML is hash-partitioned into parts of about that size, each with its
    own suffix array. Run and page counts are aggregated across parts, so partitioning does not affect the result.

    A null or empty page produces empty text, and malformed HTML is parsed on a best-effort basis. Pages without a
    host are grouped as one host. Duplicate rows and copies of a page keep their text. Empty input produces empty output.
    """
    limit_arrow_batches(pages.sparkSession)
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        xxhash64(extract_host("url")).alias("host"),
        "html",
    )
    num_parts = ceil(F.sum(zeroifnull(octet_length("html")) + 64) / bytes_per_array)
    large_hosts = store(
        pages_with_host.groupBy("host")
        .agg(num_parts.alias("parts"))
        .filter(col("parts") > 1)
    )
    part_id = pmod(xxhash64("page_id", "url", "blocks"), coalesce("parts", lit(1)))
    parsed = pages_with_host.mapInArrow(_parse_pages, _PARSED_SCHEMA)
    # All downstream stages reuse this shuffle, so pages are parsed and shuffled only once.
    partitioned = (
        parsed.join(broadcast_if_small(large_hosts), "host", "left")
        .withColumn("part", part_id)
        .repartition("host", "part")
    )

    def remove_boilerplate(part_pages: pa.Table, responses: pa.Table) -> pa.Table:
        part = _Part(part_pages, min_run)
        run_counts = (
            received(responses)
            if part_pages["parts"][0].is_valid
            else part.count_repeats(np.zeros(0, np.int64))
        )
        return _extract_part_text(part, run_counts, template_share)

    host_counts = _count_repeats_across_parts(partitioned, min_run, bytes_per_array)
    return (
        partitioned.groupBy("host", "part")
        .cogroup(host_counts)
        .applyInArrow(remove_boilerplate, _EXTRACTED_SCHEMA)
    )


def _parse_pages(batches: Batches) -> Batches:
    """Replace the HTML with compressed visible text and block features to reduce shuffle size."""
    compressor = zstandard.ZstdCompressor(level=1)
    for rows in rebatch_by_bytes(batches, "html"):
        raw_pages = (html or b"" for html in rows["html"].cast(pa.binary()).to_pylist())
        pages = [
            extract_visible_blocks(html.decode("utf-8-sig", "replace"))
            for html in raw_pages
        ]
        yield with_columns(
            rows.drop_columns("html"),
            blocks=pa.array(
                [
                    compressor.compress(
                        "\n".join(block.text for block in page).encode()
                    )
                    for page in pages
                ]
            ),
            facts=pa.array(
                [
                    [int(feature) for block in page for feature in block[1:]]
                    for page in pages
                ],
                _BLOCK_FEATURES_TYPE,
            ),
        )


def _count_repeats_across_parts(
    partitioned: DataFrame, min_run: int, bytes_per_array: int
) -> GroupedData:
    """Compute the host-wide `count_repeats` result for the runs in each part of a large host.

    Most runs occur in only one part. Short hashes filter those out cheaply, and the rest are compared by full hash.
    Pages with unique text can be identified only after that, so a final pass counts the runs on those pages.
    """

    def shorten_hashes(
        part_pages: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, int]:
        modulus = (
            _SHORT_HASHES_PER_BYTE * bytes_per_array * part_pages["parts"][0].as_py()
        )
        return hashes % modulus, modulus

    def report_short_hashes(part_pages: pa.Table) -> pa.Table:
        short_hashes, modulus = shorten_hashes(
            part_pages, _Part(part_pages, min_run).stream.hashes
        )
        unique_hashes = np.unique(short_hashes, return_counts=True)[0]
        return build_count_report(
            part_pages,
            presence_counts(np.arange(len(unique_hashes))),
            unique_hashes,
            modulus,
        )

    def report_full_hashes(part_pages: pa.Table, responses: pa.Table) -> pa.Table:
        hashes = _Part(part_pages, min_run).stream.hashes
        short_hash_indices = np.unique(
            shorten_hashes(part_pages, hashes)[0], return_inverse=True
        )[1]
        return build_count_report(
            part_pages,
            presence_counts(
                np.flatnonzero(np.isin(short_hash_indices, received(responses).runs))
            ),
            hashes,
        )

    def report_page_counts(part_pages: pa.Table, responses: pa.Table) -> pa.Table:
        part = _Part(part_pages, min_run)
        return build_count_report(
            part_pages, part.count_repeats(received(responses).runs), part.stream.hashes
        )

    # The second condition is always false. It blocks predicate pushdown past the shuffle, which would parse pages twice.
    parts = partitioned.filter(
        col("parts").isNotNull() | (spark_partition_id() < 0)
    ).groupBy("host", "part")
    candidate_runs = aggregate_reports(
        parts.applyInArrow(report_short_hashes, REPORT_SCHEMA), at_least=2
    )
    shared_runs = aggregate_reports(
        parts.cogroup(candidate_runs).applyInArrow(report_full_hashes, REPORT_SCHEMA),
        at_least=2,
    )
    return aggregate_reports(
        parts.cogroup(shared_runs).applyInArrow(report_page_counts, REPORT_SCHEMA)
    )


def _decode_blocks(pages: pa.RecordBatch) -> list[str]:
    decompressor = zstandard.ZstdDecompressor()
    page_texts = (
        decompressor.decompress(compressed).decode()
        for compressed in pages["blocks"].to_pylist()
    )
    return [
        block
        for page_text in page_texts
        if page_text
        for block in page_text.split("\n")
    ]


def _extract_part_text(
    part: "_Part", host_counts: RunCounts, template_share: float
) -> pa.Table:
    """Extract the main text of each page in a part, using host-wide counts of repeated runs."""
    pages = part.pages
    blocks = part.blocks
    layout = part.layout
    stream = part.stream
    page_indices = layout.page
    is_eligible = layout.eligible
    any_per_page = layout.on_page
    starts, run_indices = stream.find(host_counts.runs)
    is_repeated = stream.covered_blocks(starts)
    is_unique = is_eligible & ~is_repeated
    has_unique_text = any_per_page(is_unique)
    min_pages = np.where(layout.best_zone == ARTICLE, MIN_PAGES_TO_OVERRIDE_ARTICLE, 2)
    template_threshold = np.maximum(template_share * host_counts.total, min_pages)
    is_template = stream.covered_blocks(
        starts[
            host_counts.counts[run_indices] >= template_threshold[stream.page[starts]]
        ]
    )

    # The container with the most text counts as content even if it is duplicated on another page.
    is_core = layout.in_heaviest(stream.block_words * (is_eligible & ~is_template))
    keep_mask = (
        is_eligible
        & ~is_template
        & (
            is_core
            | (layout.container_totals(is_unique) > 0)
            | ~has_unique_text[page_indices]
        )
    )
    keep_mask |= (
        is_eligible & (layout.zone == ARTICLE) & ~any_per_page(keep_mask)[page_indices]
    )

    texts = []
    for page_span in starmap(slice, pairwise(layout.offsets.tolist())):
        article_span = _find_article_span(
            keep_mask[page_span] & (layout.is_title[page_span] > 0),
            keep_mask[page_span] & is_core[page_span],
            layout.shared_depth[page_span],
        )
        texts.append(
            "\n\n".join(
                compress(
                    blocks[page_span][article_span], keep_mask[page_span][article_span]
                )
            )
        )
    return pa.table(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "repeated_blocks": segment_sums(is_repeated, layout.offsets, np.int64),
        }
    )


def _find_article_span(
    is_title: np.ndarray, is_core: np.ndarray, shared_depth: np.ndarray
) -> slice:
    """Return the block slice of the smallest element enclosing a page's first title and its core content.

    The slice covers all blocks if the page has no title, or no core content other than titles.
    """
    if not (is_title.any() and (is_core & ~is_title).any()):
        return slice(None)
    anchors = [is_title.argmax(), *np.flatnonzero(is_core)[[0, -1]]]
    first, last = min(anchors), max(anchors)
    boundaries = np.flatnonzero(shared_depth < shared_depth[first + 1 : last + 1].min())
    return slice(
        boundaries[boundaries <= first].max(initial=0),
        boundaries[boundaries > last].min(initial=len(is_core)),
    )


class _PageLayout:
    """Structural features of the blocks in a batch of pages. Blocks in their page's best content zone are `eligible`."""

    def __init__(self, pages: pa.RecordBatch) -> None:
        features, offsets = from_lists(pages["facts"])
        self.zone, container, self.shared_depth, self.is_title = features.reshape(
            -1, 4
        ).T
        self.offsets = offsets // 4
        self.page = parent_indices(self.offsets)
        self.place = self.page << 32 | container
        self.best_zone = np.zeros(len(pages), self.zone.dtype)
        np.maximum.at(self.best_zone, self.page, self.zone)
        self.eligible = (self.zone == self.best_zone[self.page]) & (
            self.zone != FURNITURE
        )

    def on_page(self, block_mask: np.ndarray) -> np.ndarray:
        return segment_sums(block_mask, self.offsets, np.int64) > 0

    def container_totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of each block's container."""
        container_indices = np.unique(self.place, return_inverse=True)[1]
        return np.bincount(container_indices, weights)[container_indices]

    def in_heaviest(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks whose container has the highest total weight on its page, including ties."""
        totals = self.container_totals(weights)
        max_per_page = np.zeros(len(self.best_zone))
        np.maximum.at(max_per_page, self.page, totals)
        return totals == max_per_page[self.page]


class _TokenStream:
    """The concatenated tokens of a batch of pages. A run is an n-gram of `min_run` consecutive tokens.

    A run's id is its index in the sorted `hashes`, so it does not depend on page order.
    """

    def __init__(
        self, blocks: list[str], page_offsets: np.ndarray, min_run: int
    ) -> None:
        words = Words(pa.array(blocks, pa.string()))
        page_indices = parent_indices(page_offsets)
        self.block_words = np.diff(words.offsets)
        self.min_run = min_run
        # A boundary token follows every block. Each page ends with a unique sentinel, so no run spans two pages.
        boundaries = np.where(
            np.diff(page_indices, append=-1) != 0, page_indices + 1, 0
        ).astype(np.uint64)
        self.tokens = np.insert(words.hashes(), words.offsets[1:], boundaries)
        self.block_offsets = lengths_to_offsets(self.block_words + 1)
        self.page = np.repeat(page_indices, self.block_words + 1)
        self.starts = np.flatnonzero(self.page[:-min_run] == self.page[min_run:])
        hashes = np.zeros(len(self.starts), np.uint64)
        for offset in range(min_run):
            hashes = mix64(hashes + self.tokens[self.starts + offset] + GOLDEN_GAMMA)
        self.hashes, self.run = distinct_hashes(hashes)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of every occurrence of `runs`, and its index into `runs`."""
        index_by_run = np.full(len(self.hashes), -1)
        index_by_run[runs] = np.arange(len(runs))
        run_indices = index_by_run[self.run]
        return self.starts[run_indices >= 0], run_indices[run_indices >= 0]

    def on_two_pages(self) -> np.ndarray:
        """Return the ids of runs that the suffix array finds on multiple pages, with one entry per occurrence."""
        starts, run_indices = find_repeated_runs(self.tokens, self.min_run)
        page_counts = np.bincount(self.sightings(starts, run_indices)[0])
        return self.run[
            np.searchsorted(self.starts, starts[page_counts[run_indices] > 1])
        ]

    def sightings(
        self, starts: np.ndarray, run_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (run index, page index) pairs of the given occurrences as two arrays."""
        pairs = np.unique(run_indices << 32 | self.page[starts], return_counts=True)[0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def covered_blocks(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks with more than half their words covered by the runs at `starts`."""
        coverage_deltas = np.zeros(len(self.tokens) + 1, np.int64)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.min_run] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        is_covered[self.block_offsets[1:] - 1] = False
        return (
            2 * segment_sums(is_covered, self.block_offsets, np.int64)
            > self.block_words
        )


class _Part:
    """The pages of a host, or of one partition of it, with their blocks, layout and tokens."""

    def __init__(self, pages: pa.Table, min_run: int) -> None:
        self.pages = pa.concat_batches(pages.to_batches())
        self.blocks, self.layout = _decode_blocks(self.pages), _PageLayout(self.pages)
        self.stream = _TokenStream(self.blocks, self.layout.offsets, min_run)

    def count_repeats(self, shared_runs: np.ndarray) -> RunCounts:
        """For each repeated run, count the pages that contain it and also have unique text.

        A run is repeated if it occurs on multiple pages of this part or is shared with other parts (`shared_runs`).
        """
        layout, stream = self.layout, self.stream
        runs = np.union1d(stream.on_two_pages(), shared_runs)
        starts, run_indices = stream.find(runs)
        has_unique_text = layout.on_page(
            layout.eligible & ~stream.covered_blocks(starts)
        )
        pair_runs, pair_pages = stream.sightings(starts, run_indices)
        return RunCounts(
            runs,
            np.bincount(pair_runs[has_unique_text[pair_pages]], minlength=len(runs)),
            int(has_unique_text.sum()),
        )
