"""Remove boilerplate lines that appear on a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from playlake.functions.names import unique_column_name
from playlake.llm.tasks import broadcast_if_small, store

# Spark map and array lookups are linear scans, so each site's lines are split into this many hash buckets.
_NUM_HASH_BUCKETS = 256


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if there is none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def find_boilerplate_lines(
    docs: DataFrame, site: Column | str, ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Find lines that appear on more than `ratio` of a site's pages and on at least `min_pages` pages.

    Returns (site, line, pages, site_pages). Sites and lines are hashed, and only the hashes are shuffled. With
    map-side partial aggregation, a large site or a very common line adds only one row per task.
    """
    pages = docs.select(xxhash64(site).alias("site"), "text")
    site_totals = store(
        pages.groupBy("site")
        .agg(count("*").alias("site_pages"))
        .filter(col("site_pages") >= min_pages)
    )
    lines = pages.select(
        "site",
        explode(array_distinct(transform(_split_lines(), _line_hash))).alias("line"),
    )
    non_blank_lines = lines.filter(col("line") != _line_hash(lit("")))
    repeated_lines = (
        non_blank_lines.groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return repeated_lines.join(broadcast_if_small(site_totals), "site").filter(
        col("pages") / col("site_pages") > ratio
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = 0.05,
    min_pages: int = 3,
) -> DataFrame:
    """Remove each site's boilerplate (see `find_boilerplate_lines`) from its texts, preserving all rows and columns.

    `site` is a column or an expression such as `extract_host("url")`. Lines are split on line feeds and compared
    after trimming spaces, tabs and carriage returns. A line is counted once per page, but every occurrence is
    removed. Blank lines and lines at exactly `ratio` are kept. `min_pages` protects very small sites.

    A null text stays null but counts as a page, a text containing only boilerplate becomes empty, and rows with a
    null site are treated as one site. Duplicate rows are each counted. Empty input produces empty output.
    """
    site_hash_col = unique_column_name(docs, "site")
    buckets_col = unique_column_name(docs, "drawers")
    boilerplate_by_site = store(
        find_boilerplate_lines(docs, site, ratio, min_pages)
        .groupBy("site", _hash_bucket(col("line")).alias("drawer"))
        .agg(collect_list("line").alias("lines"))
        .groupBy(col("site").alias(site_hash_col))
        .agg(
            map_from_entries(collect_list(struct("drawer", "lines"))).alias(buckets_col)
        )
    )

    def should_keep_line(line: Column) -> Column:
        line_hash = _line_hash(line)
        return ~array_contains(
            try_element_at(buckets_col, _hash_bucket(line_hash)), line_hash
        ).eqNullSafe(True)

    # Regardless of page count, a site's boilerplate is bounded by its average lines per page divided by `ratio`.
    joined = docs.join(
        broadcast_if_small(boilerplate_by_site),
        xxhash64(site) == col(site_hash_col),
        "left",
    )
    cleaned_text = when(isnull(buckets_col), col("text")).otherwise(
        array_join(F.filter(_split_lines(), should_keep_line), "\n")
    )
    return joined.withColumn("text", cleaned_text).drop(site_hash_col, buckets_col)


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    # Trimming a character set decodes the whole line, so use plain trim when only spaces need trimming.
    has_control_chars = line.contains("\r") | line.contains("\t")
    return xxhash64(
        when(has_control_chars, btrim(line, lit(" \t\r"))).otherwise(trim(line))
    )


def _hash_bucket(line_hash: Column) -> Column:
    return pmod(line_hash, lit(_NUM_HASH_BUCKETS))
