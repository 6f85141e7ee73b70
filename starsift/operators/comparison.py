"""What differs between two versions of a table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starsift.functions.columns import column, digest
from starsift.operators.joins import possible_matches
from starsift.workspace import materialize_table

TOLERANCE = 1e-9


def row_changes(
    old: DataFrame, new: DataFrame, key: Sequence[str], long_texts: Collection[str] = ()
) -> DataFrame:
    """The rows that were added, removed or changed between two tables that are unique by ``key``.

    Gives the key, the ``change``, the ``changed_columns``, and the other columns as the structs
    ``old`` and ``new``. Null equals only null and NaN only NaN; doubles may be ``TOLERANCE`` apart.

    The key columns in ``long_texts`` are matched by their digest, and read again for the rows that
    differ: from ``old`` for the removed ones, if any, and from ``new`` for the rest. So the texts
    of the other rows need not be shuffled.
    """
    values = sorted(name for name in new.columns if name not in key)
    parts = [
        (digest if name in long_texts else column)(name).alias(name) for name in key
    ]
    # Nulls inside a struct are equal, so rows with a null in their key are matched too.
    short_key = F.struct(*parts).alias("key")

    def side(table: DataFrame, name: str, columns: Sequence[str] = values) -> DataFrame:
        return table.select(short_key, F.struct(*map(column, columns)).alias(name))

    def differs(name: str) -> Column:
        before = F.col("old")[name]
        after = F.col("new")[name]
        same = before.eqNullSafe(after)
        if isinstance(new.schema[name].dataType, DoubleType):
            same |= (F.abs(before - after) <= TOLERANCE).eqNullSafe(True)
        return F.expr("old IS NOT NULL AND new IS NOT NULL") & ~same

    changed = F.array_compact(
        F.array(*[F.when(differs(name), name) for name in values])
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(reduce(or_, map(differs, values), F.lit(False)), "changed")
    )
    pairs = side(old, "old").join(side(new, "new"), "key", "full")
    pairs = pairs.withColumn("changed_columns", changed)
    changes = pairs.withColumn("change", change).where("change IS NOT NULL")
    if long_texts:
        changes = materialize_table(changes)
        removed = F.col("change") == "removed"
        from_old = possible_matches(
            side(old, "in_full", key), changes.where(removed), "key"
        )
        from_new = possible_matches(
            side(new, "in_full", key), changes.where(~removed), "key"
        )
        in_full = from_old.union(from_new).dropDuplicates(["key"])
        changes = changes.join(in_full, "key").withColumn("key", F.col("in_full"))
    return changes.select("key.*", "change", "changed_columns", "old", "new")


def change_summary(changes: DataFrame, new_size: int) -> DataFrame:
    """One row that counts ``row_changes`` and names the columns that changed anywhere."""
    names = F.sort_array(F.array_distinct(F.flatten(F.collect_set("changed_columns"))))
    return changes.agg(
        *[
            F.expr(f"count_if(change = '{kind}') AS {kind}_rows")
            for kind in ("added", "removed", "changed")
        ],
        F.expr(f"{new_size} - count_if(change != 'removed') AS same_rows"),
        names.alias("changed_columns"),
    )
