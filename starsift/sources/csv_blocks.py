"""Parallel reader for CSV files with multiline fields.

Spark's built-in reader uses one task per multiline file, because a block may start inside a quoted
field. This module computes each block's final quote state for both possible initial states, then
chains the results to resolve the actual initial state of every block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import is_non_blank
from starsift.functions.records import (
    MULTILINE_FIELD_END_PATTERN,
    MULTILINE_FIELD_START_PATTERN,
    MULTILINE_FIELD_CONTINUATION_PATTERN,
    parse_csv_header,
)
from starsift.workspace import materialize_table

BLOCK_KEYS = ["file_name", "block"]


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``header``, ``is_header`` and ``record`` for each non-empty record.

    ``lines`` must contain each line's ``text``, ``file_name``, ``block`` offset and an ``index``
    that increases within the block. Lines after a quote that is not properly closed are treated
    as separate records.
    """
    fragments = materialize_table(_group_record_fragments(_with_quote_state(lines)))
    is_partial = F.expr("continues OR unfinished")
    complete_records = fragments.where(~is_partial).select(
        "file_name", "place", _text(F.col("lines"))
    )
    record = F.expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)")
    records = (
        complete_records.unionByName(
            materialize_table(_merge_record_fragments(fragments.where(is_partial)))
        )
        .select("file_name", "place", "place.block", record.alias("record"))
        .where("record != ''")
    )
    return records.join(
        materialize_table(_extract_headers(records)), BLOCK_KEYS
    ).select(
        "file_name", "header", F.expr("place = first.place AS is_header"), "record"
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag lines that continue a quoted field (``continues``) or leave one open (``unfinished``).

    Each line either sets the quote state regardless of its prior value, preserves it or toggles it.
    """
    text = F.col("text")
    stays_open = text.rlike(MULTILINE_FIELD_CONTINUATION_PATTERN)
    closes_field = text.rlike(MULTILINE_FIELD_END_PATTERN)
    opens_next_field = F.regexp_replace(text, MULTILINE_FIELD_END_PATTERN, "").rlike(
        MULTILINE_FIELD_START_PATTERN
    )
    end_states = {
        "if_outside": text.rlike(MULTILINE_FIELD_START_PATTERN),
        "if_inside": stays_open | opens_next_field,
    }
    lines = lines.withColumns({**end_states, "fits": stays_open | closes_field})

    def apply_transitions(transitions: Column, initial_state: bool) -> Column:
        def advance(in_quotes: Column, transition: Column) -> Column:
            return F.when(in_quotes, transition["if_inside"]).otherwise(
                transition["if_outside"]
            )

        return F.aggregate(transitions, F.lit(initial_state), advance)

    state_change = F.when(
        F.expr("if_outside OR NOT if_inside"), F.struct("index", *end_states)
    )
    transitions = F.sort_array(F.collect_list(state_change))
    block_end_states = [
        apply_transitions(transitions, name == "if_inside").alias(name)
        for name in end_states
    ]
    blocks = lines.groupBy(*BLOCK_KEYS).agg(*block_end_states)
    file_window = Window.partitionBy("file_name").orderBy("block")
    prior_transitions = F.collect_list(F.struct(*end_states)).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_start_states = blocks.select(
        *BLOCK_KEYS,
        apply_transitions(prior_transitions, False).cast("int").alias("start"),
    )

    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("index")
    reset_offset = F.expr("IF(if_outside = if_inside, int(if_inside) - flips, NULL)")
    return (
        lines.join(block_start_states, BLOCK_KEYS)
        .withColumn(
            "flips", F.expr("count_if(if_outside AND NOT if_inside)").over(block_window)
        )
        .withColumn(
            "origin",
            F.coalesce(
                F.last(reset_offset, ignorenulls=True).over(block_window), "start"
            ),
        )
        .withColumn("unfinished", F.expr("(origin + flips) % 2 = 1"))
        .withColumn("was_inside", F.lag("unfinished").over(block_window))
        .withColumn("continues", F.expr("coalesce(was_inside, start = 1) AND fits"))
    )


def _group_record_fragments(lines: DataFrame) -> DataFrame:
    """Group ``lines`` into one fragment per record and block."""
    return (
        lines.withColumn("piece", _running_record_count(BLOCK_KEYS, "index"))
        .groupBy(*BLOCK_KEYS, "piece")
        .agg(
            _collect_ordered("text", "index").alias("lines"),
            F.min_by("continues", "index").alias("continues"),
            F.max_by("unfinished", "index").alias("unfinished"),
        )
        .withColumn("place", F.struct("block", "piece", F.lit(0).alias("line")))
    )


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments of records that span blocks, and split unterminated records into lines."""
    boundaries = fragments.drop("lines").withColumn(
        "number", _running_record_count(["file_name"], "place")
    )
    is_closed = ~F.min("unfinished").over(Window.partitionBy("file_name", "number"))
    boundaries = boundaries.select(
        "file_name", "place", "number", is_closed.alias("closed")
    )
    fragments = fragments.join(boundaries, ["file_name", "place"])
    text = _text(F.flatten(_collect_ordered("lines", "place")))
    record_groups = fragments.where("closed").groupBy("file_name", "number")
    merged_records = record_groups.agg(F.min("place").alias("place"), text).drop(
        "number"
    )
    unterminated_lines = fragments.where("NOT closed").select(
        "*", F.posexplode("lines").alias("line", "text")
    )
    position = F.col("place").withField("line", F.col("line")).alias("place")
    return merged_records.unionByName(
        unterminated_lines.select("file_name", position, "text")
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return the first record of each non-blank file, repeated per block to avoid join skew."""
    file_window = Window.partitionBy("file_name")
    return (
        records.groupBy(*BLOCK_KEYS)
        .agg(
            F.min(F.struct("place", "record")).alias("first"),
            F.max(is_non_blank("record")).alias("filled"),
        )
        .withColumns(
            {
                "first": F.min("first").over(file_window),
                "filled": F.max("filled").over(file_window),
            }
        )
        .where("filled")
        .withColumn("header", parse_csv_header(F.col("first.record")))
    )


def _running_record_count(partition_cols: list[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.count_if(~F.col("continues")).over(running_window)


def _text(lines: Column) -> Column:
    return F.array_join(lines, "\n").alias("text")


def _collect_ordered(value_col: str, order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
