"""Near-duplicate document clustering with banded MinHash LSH.

Documents with identical shingle sets collapse into one *node*, and nodes that match on a band share
a *bucket*. A candidate pair must pass the Bayesian test on its signatures and then an exact Jaccard
check. Pairs are never materialized as a table. They are verified in two passes:

1. Compare each node with the highest-degree node in each of its buckets. This connects a group of
   near duplicates of any size in linear time.
2. Within each bucket, compare all pairs that are still in different components.

Both passes run in *tiles* of bounded size, which spreads a skewed bucket across many tasks. Before
the second pass, large buckets are pruned of nodes that provably have no further edges in them, such
as pages that share only a template. Every candidate pair is therefore tested, already connected, or
proven dissimilar.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    Lists,
    byte_lengths,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
    slice_by_size,
)
from starsift.llm.minhash import MinHash, first_shared_band
from starsift.llm.rows import (
    document_key,
    alias_columns,
    stored,
    unwrap_columns,
    wrap_columns,
)
from starsift.operators.graphs import find_connected_components
from starsift.operators.joins import join_skewed
from starsift.operators.ordering import keep_first
from starsift.workspace import brief_folder, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_PROBABILITY = 1e-5

# Target text size for each side of a tile. A fixed per-node overhead also bounds the node count.
TILE_BYTES = 1024**2
NODE_BYTES = 2048


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if their sets of ASCII-lowercased word shingles have a Jaccard
    similarity of at least ``threshold``. Shingles are compared by 64-bit hash. Each cluster is a
    connected component identified by its smallest ``doc_id``, and that document is marked ``kept``.

    Text shorter than one shingle counts as a single shingle. Null or blank text never matches. Null
    ids sort last, and ties on id are broken by a hash of the text. Duplicate rows get identical
    results. Only ``doc_id`` and ``text`` are read.
    """
    clusters = _classes(documents, MinHash(shingle_words, threshold, miss_probability))
    component_id = F.col("keeper.doc_id").alias("component_id")
    return clusters.select("document.doc_id", "n_shingles", component_id, "kept")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, deduplicated on id and text."""
    clusters = _classes(documents, MinHash(shingle_words, threshold, miss_probability))
    wrapped = wrap_columns(documents, document=document_key())
    canonical = wrapped.join(
        clusters.where("kept").select("document"), "document", "left_semi"
    )
    return unwrap_columns(keep_first(canonical, ["document"], ["document"]))


def _classes(documents: DataFrame, minhash: MinHash) -> DataFrame:
    texts = documents.select(document_key().alias("document"), "text")
    with brief_folder(documents.sparkSession) as tmp_dir:
        signatures = stored(_compute_signatures(texts, minhash), f"{tmp_dir}/signed")
        nodes = keep_first(signatures.where("n_shingles > 0"), ["digest"], ["node"])
        nodes = stored(nodes, f"{tmp_dir}/nodes")
        roots = _find_duplicate_components(
            stored(_find_candidate_nodes(nodes, texts), f"{tmp_dir}/contested"), minhash
        )

        lookup = nodes.join(roots, "node", "left").selectExpr(
            "digest", "nvl(parent, node) AS root"
        )
        rows = join_skewed(signatures.drop("signature"), lookup, "digest", "left")
        rows = stored(
            rows.selectExpr("document", "n_shingles", "nvl(root, node) AS root")
        )
    canonical = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    clusters = join_skewed(
        rows, rows.groupBy("root").agg(canonical.alias("keeper")), "root"
    )
    return clusters.withColumn("kept", F.col("document") == F.col("keeper"))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's ``signature``, shingle set ``digest`` and ``node`` id.

    Node ids are stable only after the result is materialized.
    """

    def hash_chunk(texts: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(texts)
        keys = Lists(
            minhash.signatures(sets).ravel(), np.arange(len(sets) + 1) * minhash.bands
        )
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        return pa.StructArray.from_arrays(
            [sizes, digests, keys.to_arrow()], ["n_shingles", "digest", "signature"]
        )

    @F.arrow_udf("n_shingles long, digest binary, signature array<long>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts) + NODE_BYTES)
        return pa.concat_arrays([hash_chunk(texts[chunk]) for chunk in chunks])

    signatures = texts.select("document", signature_udf("text").alias("set"))
    return signatures.select(
        "document", "set.*", F.monotonically_increasing_id().alias("node")
    )


def _find_candidate_nodes(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their text, shared ``buckets`` and bucket size sum."""
    members = nodes.select("node", F.explode("signature").alias("bucket"))
    shared = join_skewed(
        members, members.groupBy("bucket").count().where("count > 1"), "bucket"
    )
    candidates = shared.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("neighbours")
    )
    with_document = candidates.join(
        nodes.select("node", "document", "signature"), "node"
    )
    with_text = keep_first(
        join_skewed(texts, with_document, "document"), ["node"], ["node"]
    )
    return with_text.withColumn("weight", F.octet_length("text") + NODE_BYTES).drop(
        "document"
    )


def _find_duplicate_components(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Map each connected ``node`` to the smallest node id in its component, as ``parent``."""
    members = candidates.select(
        "node", "neighbours", "weight", F.explode("buckets").alias("bucket")
    )
    centre = F.max(F.struct("neighbours", "node", "weight")).alias("centre")
    members = join_skewed(members, members.groupBy("bucket").agg(centre), "bucket")
    non_centres = stored(members.where("node != centre.node").drop("neighbours"))

    edges = _verify_candidate_pairs(
        _group_by_centre(non_centres), candidates, minhash, in_buckets=False
    )
    roots = find_connected_components(materialize(edges))

    labelled = non_centres.join(roots, "node", "left")
    labelled = labelled.selectExpr(
        "bucket", "node", "weight", "nvl(parent, node) AS component"
    )
    sides = _build_cross_component_groups(
        _prune_large_buckets(labelled, candidates, minhash)
    )
    edges = _verify_candidate_pairs(sides, candidates, minhash, in_buckets=True)
    return find_connected_components(materialize(roots.unionByName(edges)))


def _group_by_centre(members: DataFrame) -> DataFrame:
    """Build a group per centre: the centre on the left, its buckets' other nodes on the right."""
    sides = "stack(2, centre.node, centre.weight, true, 0L, node, weight, false, 1L)"
    rows = members.selectExpr(
        "centre.node AS group", f"{sides} AS (node, weight, is_left, turn)"
    )
    return rows.distinct().withColumn("component", F.col("node"))


def _prune_large_buckets(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop nodes from large buckets when they cannot match a node in another component.

    A bucket is large if its weight, excluding its heaviest component, exceeds ``TILE_BYTES``.
    """
    weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    residuals = weights.groupBy("bucket").agg(
        (F.sum("weight") - F.max("weight")).alias("rest")
    )
    large_buckets = stored(residuals.where(F.col("rest") > TILE_BYTES).select("bucket"))
    if large_buckets.isEmpty():
        return members
    large, small = (
        join_skewed(members, large_buckets, "bucket", how) for how in ("semi", "anti")
    )
    texts = large.select("node", "component").distinct().join(candidates, "node")
    return stored(
        small.unionByName(
            large.join(_find_linkable_nodes(texts, minhash), "node", "semi")
        )
    )


def _find_linkable_nodes(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Find each ``node`` that could match a node in another ``component``, in linear time.

    The intersection of two similar sets covers at least the threshold fraction of each, so at least
    that fraction of a node's shingles must occur in other components.
    """

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = hash_shingles(texts, minhash.shingle_words).as_sets()
        return Lists(sets.values.view(np.int64), sets.offsets).to_arrow()

    @F.arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return map_slices(texts, build_shingle_sets)

    with brief_folder(texts.sparkSession) as tmp_dir:
        sets = texts.select("node", "component", shingles_udf("text").alias("set"))
        sets = stored(sets, f"{tmp_dir}/sets").withColumn(
            "size", F.size("set").cast("long")
        )
        exploded = sets.select(
            "node", "component", "size", F.explode("set").alias("shingle")
        )
        is_common = (F.min("component") != F.max("component")).alias("is_common")
        common = (
            exploded.groupBy("shingle")
            .agg(is_common)
            .where("is_common")
            .select("shingle")
        )
        shared = join_skewed(
            exploded, stored(common, f"{tmp_dir}/common"), "shingle", "semi"
        )
        numerator, denominator = minhash.threshold.as_integer_ratio()
        meets_threshold = F.col("count") * denominator >= F.col("size") * numerator
        return stored(
            shared.groupBy("node", "size").count().where(meets_threshold).select("node")
        )


def _build_cross_component_groups(members: DataFrame) -> DataFrame:
    """Build a group per multi-component bucket, with the largest component on the right only."""
    sizes = members.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    mixed = (
        sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("kinds"))
        .where("kinds > 1")
    )
    return join_skewed(members, mixed, "bucket").selectExpr(
        "bucket AS group",
        "node",
        "weight",
        "component",
        f"IF(component = largest, {2**63 - 1}, component) AS turn",
        "explode(IF(component = largest, array(false), array(false, true))) AS is_left",
    )


def _verify_candidate_pairs(
    sides: DataFrame, candidates: DataFrame, minhash: MinHash, in_buckets: bool
) -> DataFrame:
    """Compare each left node in a group with the right nodes that have a greater ``turn``.

    Returns edges between components. When the groups are buckets (``in_buckets``), each pair is
    compared only in its first shared bucket.
    """
    member = F.struct("node", "component", "turn", "signature", "text")
    enriched = join_skewed(_tiled(stored(sides)), candidates.drop("weight"), "node")
    tiles = enriched.groupBy("group", "left_part", "right_part").agg(
        F.collect_list(F.when(F.col("is_left"), member)).alias("left"),
        F.collect_list(F.when(~F.col("is_left"), member)).alias("right"),
        F.sum("weight").alias("weight"),
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["weight"].to_numpy()):
                edges = np.array(
                    [*_find_tile_edges(batch[chunk], minhash, in_buckets)], np.int64
                )
                yield pa.record_batch([*edges.reshape(-1, 2).T], ["node", "parent"])

    return tiles.mapInArrow(find_edges, "node long, parent long").distinct()


def _tiled(sides: DataFrame) -> DataFrame:
    """Hash-partition both sides of a group and replicate each node to all its partition's tiles."""

    def count_parts(on_side: Column) -> Column:
        parts_by_size = F.ceil(F.sum(F.when(on_side, F.col("weight"))) / TILE_BYTES)
        return F.least(parts_by_size, F.count_if(on_side))

    def assign_parts(on_side: Column, count_col: str) -> Column:
        part = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(on_side, part).otherwise(F.sequence(F.lit(0), F.col(count_col) - 1))
        )

    is_left = F.col("is_left")
    grids = sides.groupBy("group").agg(
        *alias_columns(lefts=count_parts(is_left), rights=count_parts(~is_left))
    )
    rows = join_skewed(sides, grids, "group").withColumn(
        "left_part", assign_parts(is_left, "lefts")
    )
    return rows.withColumn("right_part", assign_parts(~is_left, "rights"))


def _find_tile_edges(
    tiles: pa.RecordBatch, minhash: MinHash, in_buckets: bool
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similar pairs as (higher, lower) component edges."""
    members = pa.concat_arrays([tiles["left"].flatten(), tiles["right"].flatten()])
    nodes, components, ranks, signatures, texts = members.flatten()
    signatures = signatures.flatten().to_numpy().reshape(len(members), minhash.bands)

    n_left, n_right = (
        tiles[side].value_lengths().to_numpy() for side in ("left", "right")
    )
    fanout = np.repeat(n_right, n_left)
    left = np.repeat(np.arange(len(fanout)), fanout)
    right = len(fanout) + concat_ranges(
        np.repeat(lengths_to_offsets(n_right)[:-1], n_left), fanout
    )
    should_compare = ranks.to_numpy()[left] < ranks.to_numpy()[right]
    if in_buckets:
        buckets = np.repeat(tiles["group"].to_numpy(), n_left * n_right)
        should_compare &= first_shared_band(signatures, left, right) == buckets
    pairs = np.stack([left[should_compare], right[should_compare]], axis=1)
    pairs = pairs[minhash.survivors(signatures, *pairs.T)]

    node_pairs = nodes.to_numpy()[pairs]
    node_ids, first_idx = np.unique(node_pairs, return_index=True)
    sets = dict(
        zip(
            node_ids.tolist(),
            minhash.shingle_sets(texts.take(pairs.ravel()[first_idx])),
        )
    )
    parents = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component)) is not None:
            parents[component], component = parents.get(parent, parent), parent
        return component

    for (src, dst), endpoints in zip(
        node_pairs.tolist(), components.to_numpy()[pairs].tolist()
    ):
        lower, higher = sorted(map(find_root, endpoints))
        if lower != higher and minhash.are_similar(sets[src], sets[dst]):
            parents[higher] = lower
            yield higher, lower
