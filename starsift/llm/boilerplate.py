"""Per-site line deduplication: remove boilerplate lines that appear on many of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, column
from starsift.llm.rows import (
    bisect_right,
    let,
    alias_columns,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from starsift.operators.joins import KeySalter
from starsift.operators.ordering import keep_first
from starsift.workspace import materialize_table

BOILERPLATE_RATIO = 0.1
MIN_PAGES = 3


def extract_url_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without ``www.``, or null if it has no host."""
    host = F.lower(F.try_parse_url(F.trim(column(url)), F.lit("HOST")))
    return F.regexp_replace(host, r"^www\.|\.$", "")


def remove_boilerplate(
    pages: DataFrame,
    host: ColumnOrName = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of their host's pages.

    Adds ``n_lines`` and ``n_removed_lines``. Lines are split on LF and compared by a 64-bit hash of
    their trimmed content. Retained lines keep their original order and bytes.

    A line counts once per page and must appear on at least ``min_pages`` pages, which avoids false
    positives on small hosts. Identical pages within a host count once, so duplication alone does
    not make a text boilerplate. Blank lines, null texts and pages without a host are unchanged.
    All rows are returned, including duplicates. Existing ``n_lines`` and ``n_removed_lines``
    columns are overwritten, and all other columns are preserved.

    Only hashes are aggregated. The size of a host's boilerplate list is bounded by its mean lines
    per page divided by ``ratio``. Large hosts are salted when joining the lists to the pages, and
    Spark broadcasts the lists if their measured size is small enough.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1")
    # Wrap the host in a struct so that a null host is a regular join key and can be salted.
    site = F.struct(column(host).alias("host"))
    wrapped = wrap_columns(pages, site=site, text=F.col("text"))
    salter = KeySalter(wrapped, "site")
    frequent = _find_frequent_lines(
        wrapped.where("site.host IS NOT NULL"), salter, ratio, min_pages
    )
    lookup = frequent.groupBy("site").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )
    lookup = materialize_table(salter.replicate(lookup))
    # Salt on doc_id to distribute duplicate texts, and on text to distribute rows without an ID.
    joined = salter.scatter(wrapped, "row.doc_id", "text").join(
        lookup, salter.keys, "left"
    )
    cleaned = joined.select(
        "row", F.inline(F.array(let(F.split("text", "\n"), _drop_boilerplate_lines)))
    )
    return unwrap_columns(
        cleaned, **{name: F.col(name) for name in cleaned.columns[1:]}
    )


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\v\f\r")))


def _find_frequent_lines(
    pages: DataFrame, salter: KeySalter, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hash of each boilerplate line."""
    hashes = F.transform(F.split(text_or_empty(), "\n"), _hash_line)
    lines = F.array_remove(F.array_distinct(hashes), _hash_line(F.lit("")))
    hashed = pages.select(
        "site", *alias_columns(page=F.xxhash64(text_or_empty()), lines=lines)
    )
    unique_pages = keep_first(hashed, ["page", "site"], ["page"])
    # Append a null sentinel line to each page. Its count is the host's total page count.
    exploded = unique_pages.select(
        "site", F.explode(F.array_append("lines", None)).alias("line")
    )
    counts = exploded.groupBy("site", "line").count().where(F.col("count") >= min_pages)
    counts = materialize_table(counts)
    totals = counts.where("line IS NULL").select("site", F.col("count").alias("total"))
    salted_counts = salter.scatter(counts.where("line IS NOT NULL"), "line")
    joined = salted_counts.join(salter.replicate(totals), salter.keys)
    return joined.where(F.col("count") / F.col("total") > ratio).select("site", "line")


def _drop_boilerplate_lines(lines: Column) -> Column:
    boilerplate = F.col("boilerplate")

    def is_boilerplate(line_hash: Column) -> Column:
        return F.get(boilerplate, bisect_right(boilerplate, line_hash) - 1).eqNullSafe(
            line_hash
        )

    def build_result(retained: Column) -> Column:
        before, after = (
            F.coalesce(F.array_size(array), F.lit(0)) for array in (lines, retained)
        )
        counts = alias_columns(
            n_lines=before.cast("long"), n_removed_lines=(before - after).cast("long")
        )
        return F.struct(F.array_join(retained, "\n").alias("text"), *counts)

    return let(
        F.filter(lines, lambda line: ~let(_hash_line(line), is_boilerplate)),
        build_result,
    )
