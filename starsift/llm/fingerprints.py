"""FracMinHash sketches, which retain every shingle hash below a fixed fraction of the hash range.

Sketch size grows with text length, and shingles are sampled consistently across texts. Unlike
fixed-size MinHash, this supports estimating the containment of a short text in a much longer one,
and sketches can be merged by set union. See Broder, "On the Resemblance and Containment of
Documents" (1997), and Irber et al., "Lightweight Compositional Analysis of Metagenomes with
FracMinHash" (2022).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from starsift.functions.columns import ColumnOrName, column
from starsift.llm.arrays import Lists, map_slices, hash_shingles
from starsift.llm.rows import unwrap_columns, wrap_columns
from starsift.operators.joins import join_skewed
from starsift.operators.ordering import keep_first

SCALE = 8
SHINGLE_WORDS = 5


def sketch(
    text: ColumnOrName, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct hashes of about one in ``scale`` word shingles of the full text.

    Ignores differences in ASCII case and whitespace. A text shorter than ``shingle_words`` is one
    shingle. Null and blank texts produce empty sketches, and short texts may as well.
    Rows are sketched independently with no shuffle, and identical texts produce identical sketches.
    """
    max_hash = _max_hash(scale)

    def sample_hashes(texts: pa.Array) -> pa.Array:
        shingles = hash_shingles(texts, shingle_words)
        hashes = Lists((shingles.values >> 1).view(np.int64), shingles.offsets)
        return hashes.where(hashes.values <= max_hash).as_sets().to_arrow()

    @F.arrow_udf(ArrayType(LongType()))
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return map_slices(texts, sample_hashes)

    return sketch_texts(column(text))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(query, reference)), F.array_size(query)
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts; null if both sketches are empty."""
    n_shared = F.array_size(F.array_intersect(left, right))
    return F.try_divide(n_shared, F.array_size(left) + F.array_size(right) - n_shared)


def merge_sketches(*sketches: ColumnOrName) -> Column:
    """Return the union of the given sketches, which must have the same scale."""
    return F.sort_array(F.array_distinct(F.concat(*sketches)))


def downsample_sketch(hashes: ColumnOrName, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``. Equivalent to sketching the text at that scale."""
    return F.filter(hashes, lambda value: value <= _max_hash(scale))


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def merge_sketches_by_group(
    df: DataFrame, group: ColumnOrName, hashes: ColumnOrName
) -> DataFrame:
    """Merge sketches by ``group``, returning one row per ``hash`` so sketches can be any size."""
    return df.select(
        column(group).alias("group"), F.explode(hashes).alias("hash")
    ).distinct()


def estimate_containment(
    df: DataFrame, hashes: ColumnOrName, reference: DataFrame
) -> DataFrame:
    """Add ``containment``: the estimated fraction of each text's shingles found in a corpus.

    ``reference`` is the corpus sketch at the same scale, e.g. from ``merge_sketches_by_group``. All
    its rows are treated as one sketch, which can be any size because hashes are matched by a join.
    Identical input sketches are deduplicated before the join.

    All rows are returned, including duplicates. The estimate is null for a null or empty sketch,
    and 0 for an empty corpus. An existing ``containment`` column is overwritten, and all other
    columns are preserved.
    """
    hashes = column(hashes)
    wrapped = wrap_columns(
        df, hashes=hashes, key=F.struct(F.xxhash64(hashes), F.get(hashes, 0))
    )
    unique_sketches = keep_first(wrapped.drop("row"), ["key"], ["key"])
    exploded = unique_sketches.select("key", F.explode("hashes").alias("hash"))
    matched = join_skewed(
        exploded, reference.select("hash").distinct(), "hash", "left_semi"
    )
    with_counts = join_skewed(wrapped, matched.groupBy("key").count(), "key", "left")
    return unwrap_columns(
        with_counts,
        containment=F.try_divide(F.zeroifnull("count"), F.array_size("hashes")),
    )


def _max_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("The scale must be at least 1")
    return 2**63 // scale - 1
