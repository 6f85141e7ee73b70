"""Term counts (words or features) per group of documents."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.text import Terms, make_term_counter


def count_terms(
    df: DataFrame,
    group_col: str,
    text_col: str,
    tokenize: Callable[[pa.Array], Terms],
    *,
    per_text: bool = True,
    min_share: float = 0,
) -> DataFrame:
    """Return the ``count`` of each ``term`` per group, plus a null-term row with the group total.

    Counts and totals measure documents, or term occurrences if ``per_text`` is false. Each Arrow
    batch is tokenized and pre-aggregated locally, so Spark handles one row per distinct term
    instead of one per token.

    With ``min_share``, each batch drops terms at or below that share of its total. A term is then
    undercounted by at most that share of the group total.
    """
    schema = (
        StructType([df.schema[group_col]]).add("term", "string").add("count", "long")
    )
    partial_counts = df.select(group_col, text_col).mapInArrow(
        make_term_counter(tokenize, per_text, min_share), schema
    )
    return partial_counts.groupBy(group_col, "term").agg(F.sum("count").alias("count"))
