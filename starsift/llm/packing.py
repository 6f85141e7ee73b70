"""Pack document chunks into training sequences with shortest-pack-first histogram packing.

The packing plan is computed from the histogram of chunk lengths, whose size is bounded by the
sequence length, and is joined back to the chunks on length and rank within that length. See Krell
et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.rows import rank_within_group, unwrap_columns, wrap_columns
from starsift.llm.tokenizing import ID_TYPE
from starsift.workspace import materialize_table

SEQUENCE_LENGTH = 2048


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences: ``filled`` tokens in ``runs`` of (length, copies)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        *prefix, (last, copies) = self.runs
        runs = (
            (*prefix, (last, copies + 1))
            if last == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.filled + length, runs, count)


class _Placement(NamedTuple):
    """Maps chunks of one length with rank in [``first_rank``, ``end_rank``) to a pattern's run."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    copies: int


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs, opening new packs when none fit.

    Each length splits at most one pattern and creates at most two, so there are at most
    ``3 * capacity`` patterns regardless of the counts.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        n_full_packs, remainder = divmod(remaining, capacity // length)
        for copies, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if copies and count:
                heapq.heappush(
                    patterns, Pattern(copies * length, ((length, copies),), count)
                )
    return sorted(patterns, reverse=True)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    Requires ``doc_id``, ``start`` and ``length``, as produced by ``tokenize_and_chunk``. Raises
    ``ValueError`` if a length is null or outside [1, ``capacity``]. Chunks of equal length are
    ordered by a hash of ``doc_id`` and ``start``, and duplicate chunks each get their own position.
    """
    chunks = materialize_table(chunks)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).agg(F.count("*")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # A pattern has fewer than sqrt(2 * capacity) runs, so the capacity bounds the broadcast size.
    plan = [
        placement._asdict()
        for placement in _iter_placements(plan_packing_patterns(histogram, capacity))
    ]
    schema = pa.schema([(name, pa.int64()) for name in _Placement._fields])
    plan = F.broadcast(
        chunks.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))
    )

    wrapped = wrap_columns(chunks, length=F.col("length"))
    ranked = rank_within_group(wrapped, "length", ["row.doc_id", "row.start"])
    assigned = ranked.join(plan, "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return unwrap_columns(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``capacity`` and its ``pieces``.

    ``pieces`` records the document boundaries, for building attention masks.
    """
    chunk = F.struct("doc_id", "start", "offset", "length").alias("piece")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", chunk, "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded_ids = F.rpad(ids, capacity * ID_TYPE.itemsize, padding)
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("parts.piece").alias("pieces")
    )


def _iter_placements(patterns: list[Pattern]) -> Iterator[_Placement]:
    sequence_id, next_rank = 0, Counter()
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.count
            yield _Placement(
                length, first_rank, next_rank[length], sequence_id, offset, copies
            )
            offset += copies * length
        sequence_id += pattern.count
