"""Remove boilerplate: lines that a site repeats on a large fraction of its own pages.

Only built-in Spark functions are used. Counting shuffles hashes and positions, never the line text.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loadloom.operators.lookup import lookup_join
from loadloom.series import ROW_ID_COL
from loadloom.session import stage


def extract_host(url: Column) -> Column:
    """Return the lower-case host of a URL without a leading ``www.``, or null if there is no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(?i:www\.)?(\[[^\]]*\]|[^/?#:\s]+)",
        1,
    )
    return nullif(lower(host), lit(""))


def drop_boilerplate_lines(
    docs: DataFrame, host: Column, ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of a ``host``'s pages, and add ``lines_dropped``.

    Every row counts as a page, including duplicates, and a line counts once per page. A line must also appear on
    at least ``min_pages`` pages; otherwise a small site would lose all its text. Lines are split on line feeds and
    trimmed before comparison. Blank lines, null texts and pages without a host are left unchanged. A page that
    contains only boilerplate becomes empty. All rows and other columns are preserved.
    """
    host = host.cast("string")
    text = col("text").cast("string")
    pages = docs.select(
        struct("*").alias("page"),
        xxhash64("doc_id").alias(ROW_ID_COL),
        xxhash64(host.isNull(), host, text).alias("content"),
        when(host.isNotNull(), xxhash64(host)).alias("host"),
        text.alias("text"),
    )
    page_key = [ROW_ID_COL, "content"]
    pages_with_host = pages.filter(col("host").isNotNull())
    line_hashes = stage(
        pages_with_host.select(
            *page_key, "host", transform(_split_lines(), _line_hash).alias("lines")
        ),
        "line-hashes",
    )

    exploded_lines = line_hashes.select(
        *page_key, "host", posexplode("lines").alias("place", "line")
    )
    matched_lines = lookup_join(
        exploded_lines.dropna(),
        _find_boilerplate_lines(line_hashes, ratio, min_pages),
        ["host", "line"],
    )
    dropped_positions = matched_lines.groupBy(*page_key).agg(
        collect_set("place").alias("dropped")
    )

    joined = lookup_join(
        pages.drop("host", "text"), dropped_positions, page_key, "left"
    )
    joined = joined.withColumn("text", col("page.text").cast("string"))
    joined = joined.withColumn(
        "lines", when(col("dropped").isNotNull(), _split_lines())
    )
    retained_positions = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    cleaned_text = coalesce(
        array_join(
            transform(retained_positions, lambda position: col("lines")[position]), "\n"
        ),
        "text",
    )
    page = (
        col("page")
        .withField("text", cleaned_text)
        .withField("lines_dropped", zeroifnull(array_size("dropped")))
    )
    return joined.select(page.alias("page")).select("page.*")


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    return nullif(xxhash64(btrim(line, lit(" \t\r\v\f"))), xxhash64(lit("")))


def _find_boilerplate_lines(
    line_hashes: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hashes of the lines to remove."""
    page_lines = line_hashes.select(
        "host", explode(array_distinct("lines")).alias("line")
    ).dropna()
    repeated_lines = (
        page_lines.groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    host_totals = (
        line_hashes.groupBy("host")
        .agg(count("*").alias("host_pages"))
        .filter(col("host_pages") >= min_pages)
    )
    numerator, denominator = (
        Fraction(ratio).limit_denominator(1_000_000).as_integer_ratio()
    )
    line_frequencies = lookup_join(repeated_lines, host_totals, ["host"])
    return line_frequencies.filter(
        col("pages") * denominator > col("host_pages") * numerator
    ).select("host", "line")
