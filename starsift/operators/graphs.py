"""Connected components and nearest-label search on graphs represented as groups (cliques).

A group of n nodes is stored as n membership rows rather than n * n pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import join_skewed
from starsift.workspace import materialize, materialize_table

# Initial maximum degree for contracting a vertex into shortcut edges between its neighbours. The
# limit grows with the iteration count, so only long searches pay for the extra shortcuts.
FEW_NEIGHBOURS = 4


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component. That root has no row of its own.

    ``edges`` must be materialized and point from a ``node`` to a smaller ``parent``. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and iterations are logarithmic in path length.
    """
    while not _is_star_forest(edges):
        edges = materialize(_merge_parents(_skip_to_grandparents(edges)))
    return edges


def find_nearest_labels(memberships: DataFrame) -> DataFrame:
    """Return the nearest ``label`` and its distance in ``hops`` for each unlabelled ``node``.

    ``memberships`` has one row per ``group`` and ``node``, with a nullable ``label``. Ties go to
    the smallest label, and nodes with no reachable label are omitted. The graph is bipartite
    between groups and unlabelled nodes, so one hop is two edges.

    Each iteration propagates every vertex's best label to its neighbours, then contracts an
    independent set of low-degree vertices into shortcut edges. A path or tree shrinks by a constant
    fraction per iteration (Miller and Reif, "Parallel Tree Contraction", 1985), as does a band of
    overlapping groups once the degree limit reaches its width. After convergence, contracted
    vertices are labelled from their neighbours in reverse order of contraction.
    """
    edges, vertices = _build_unlabelled_graph(materialize_table(memberships))
    contractions = []
    while True:
        max_degree = max(FEW_NEIGHBOURS, len(contractions))
        updated = materialize_table(_take_offers(edges, vertices, max_degree))
        if updated.where("improved").isEmpty():
            break
        to_contract = updated.where("leaves").withColumnRenamed("vertex", "source")
        to_contract = to_contract.join(edges, "source")
        neighbours = F.collect_list(F.struct("target", "length")).alias("ways")
        contractions.append(
            materialize_table(to_contract.groupBy("source", "best").agg(neighbours))
        )
        edges = materialize_table(_contract_vertices(edges, contractions[-1]))
        vertices = updated.where("NOT leaves").select("vertex", "best")

    resolved = [vertices]
    for contracted in reversed(contractions):
        neighbours = contracted.selectExpr(
            "source AS vertex", "best AS own", "inline(ways)"
        )
        target_labels = reduce(DataFrame.union, resolved).withColumnRenamed(
            "vertex", "target"
        )
        candidates = join_skewed(neighbours, target_labels, "target", "left").groupBy(
            "vertex"
        )
        resolved.append(
            materialize_table(
                candidates.agg(F.min(F.least("own", _extend_best_path())).alias("best"))
            )
        )
    nodes = reduce(DataFrame.union, resolved).where(
        "vertex.node IS NOT NULL AND best IS NOT NULL"
    )
    return nodes.selectExpr(
        "vertex.node", "best.label", "int(best.distance / 2) AS hops"
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_skewed(edges, grandparents, "parent", "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    joined = join_skewed(edges, _get_min_parents(edges), "node")
    relinked = joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id").groupBy("id")
    counts = endpoints.agg(
        F.expr("count_if(role = 'node') + max(int(role = 'parent')) AS ties")
    )
    return counts.where("ties > 1").isEmpty()


def _build_unlabelled_graph(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build bidirectional edges, and vertices with their initial ``best`` distance and label."""
    # The leading hash makes vertices cheap to compare.
    endpoints = memberships.selectExpr(
        "struct(xxhash64(node, 0) AS draw, node, IF(false, group, NULL) AS group) AS node",
        "struct(xxhash64(group, 1) AS draw, IF(false, node, NULL) AS node, group) AS group",
        "label",
    )
    edges_sql = "stack(2, node, group, group, node) AS (source, target)"
    edges = materialize_table(
        endpoints.where("label IS NULL").selectExpr(edges_sql, "1L AS length")
    )
    initial_best = F.min(
        F.struct(F.lit(1).cast("long").alias("distance"), "label")
    ).alias("best")
    labelled = (
        endpoints.where("label IS NOT NULL")
        .groupBy(F.col("group").alias("vertex"))
        .agg(initial_best)
    )
    vertices = (
        edges.selectExpr("source AS vertex").distinct().join(labelled, "vertex", "left")
    )
    return edges, materialize_table(vertices)


def _extend_best_path() -> Column:
    return F.col("best").withField("distance", F.col("best.distance") + F.col("length"))


def _take_offers(edges: DataFrame, vertices: DataFrame, few: int) -> DataFrame:
    """Run one round of label propagation and select the vertices to contract.

    Returns each vertex's new ``best``, an ``improved`` flag, and a ``leaves`` flag marking it for
    contraction. Vertices of degree at most ``few`` are candidates, and a candidate is selected if
    its (degree, hash) priority is lower than that of every adjacent candidate.
    """
    degrees = edges.groupBy("source").agg(F.count("*"), F.sum("length"))
    degrees = degrees.toDF("source", "degree", "reach")
    senders = vertices.withColumnRenamed("vertex", "source").join(
        degrees, "source", "left"
    )
    # The hash changes with the vertex's edges, so no ordering can stall path contraction for long.
    priority = F.struct("degree", F.xxhash64("source", "reach").alias("draw"))
    senders = senders.withColumn("turn", F.when(F.col("degree") <= few, priority))
    messages = join_skewed(edges, senders, "source").groupBy(
        F.col("target").alias("source")
    )
    messages = messages.agg(
        F.min(_extend_best_path()).alias("offer"), F.min("turn").alias("rival")
    )
    return senders.join(messages, "source", "left").selectExpr(
        "source AS vertex",
        "least(best, offer) AS best",
        "NOT least(best, offer) <=> best AS improved",
        "turn IS NOT NULL AND (rival IS NULL OR turn < rival) AS leaves",
    )


def _contract_vertices(edges: DataFrame, contracted: DataFrame) -> DataFrame:
    """Replace the edges of contracted vertices with shortcuts. A length of -1 marks a deletion."""
    incident_edges = contracted.select("source", "ways", F.inline("ways"))
    tombstones = incident_edges.selectExpr(
        "stack(2, source, target, target, source)", "-1L"
    )
    edge_pairs = incident_edges.withColumn("other", F.explode("ways")).where(
        "target != other.target"
    )
    shortcuts = edge_pairs.selectExpr(
        "target", "other.target AS beyond", "length + other.length"
    )
    merged = edges.union(tombstones).union(shortcuts).groupBy("source", "target")
    return merged.agg(F.min("length").alias("length")).where("length > 0")
