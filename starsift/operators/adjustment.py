"""Product ratings adjusted for reviewer bias and small sample sizes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.cleaning import clean_reviews
from starsift.operators.joins import join_skewed
from starsift.workspace import materialize

# Broadcast vectors with up to this many entries (16 bytes each) to avoid shuffling the link table.
BROADCAST_ENTRIES = 1_000_000


def compute_adjusted_ratings(
    reviews: DataFrame, penalty: float = 5, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each product's raw mean rating and its rating adjusted for reviewer bias.

    Ratings are modelled as the global mean plus a product effect plus a reviewer effect, fitted by
    ridge regression with L2 strength ``penalty``. The optimal reviewer effects follow from the
    product effects, leaving one equation per product. That system is solved by conjugate gradient
    on distributed vectors, until every rating's error is at most ``tolerance``.
    """
    ratings = materialize(
        clean_reviews(reviews)
        .where("reviewer_id IS NOT NULL AND overall BETWEEN 1 AND 5")
        .select("review_id", "asin", "reviewer_id", "overall")
    )
    global_mean = ratings.agg(F.avg("overall")).first()[0] or 0.0

    # Use the first review id as a surrogate key for reviewers and products; it is cheap to shuffle.
    reviewer_weight = F.count("*") + penalty
    reviewers = ratings.groupBy("reviewer_id").agg(
        F.min("review_id").alias("author"),
        (F.sum(F.col("overall") - global_mean) / reviewer_weight).alias("leniency"),
        (penalty / reviewer_weight).alias("slack"),
    )
    ratings = materialize(
        join_skewed(ratings, reviewers, "reviewer_id").drop("reviewer_id")
    )
    products = materialize(
        ratings.groupBy("asin").agg(
            F.min("review_id").alias("product"),
            F.count_if(F.col("review_id") == F.col("author")).alias("new_authors"),
            F.count("*").alias("review_count"),
            F.avg("overall").alias("avg_stars"),
            (F.count("*") + penalty).alias("weight"),
            (F.sum("slack") + penalty).alias("row_sum"),
            F.sum(F.col("overall") - global_mean - F.col("leniency")).alias("residual"),
        )
    )
    links = materialize(
        join_skewed(ratings, products, "asin").select("product", "author")
    )
    sizes = products.selectExpr(
        "count(*) AS product", "sum(new_authors) AS author"
    ).first()
    equations = products.select("product", "weight", "row_sum", "residual")
    effects = _solve_conjugate_gradient(
        equations,
        partial(_with_matrix_vector_product, links, sizes.asDict(), penalty),
        tolerance,
    )
    return products.join(effects, "product").select(
        "asin",
        "review_count",
        "avg_stars",
        (F.col("effect") + global_mean).alias("adjusted_stars"),
    )


def _solve_conjugate_gradient(
    equations: DataFrame,
    with_matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve for each product's ``effect`` by conjugate gradient, preconditioned with ``weight``.

    The matrix has positive row sums and non-positive off-diagonal entries, so the maximum ratio
    of residual to row sum bounds the error of every effect.
    """
    state = equations.withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned_residual = residual / F.col("weight")
    prev_norm = 1.0
    while True:
        error_bound = F.max(F.abs(residual) / F.col("row_sum"))
        norm, error = state.agg(
            F.sum(residual * preconditioned_residual), error_bound
        ).first()
        if error is None or error <= tolerance:
            return state.select("product", "effect")
        state = state.withColumn(
            "direction", preconditioned_residual + norm / prev_norm * direction
        )
        state = materialize(with_matvec(state))
        step_size = norm / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": F.col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("image")
        prev_norm = norm


def _with_matrix_vector_product(
    links: DataFrame, sizes: dict[str, int], penalty: float, state: DataFrame
) -> DataFrame:
    """Add ``image``, the product of the system matrix and ``direction``.

    This is the weighted direction minus the part explained by the reviewer effects.
    """

    def join_links(vector: DataFrame, join_key: str) -> DataFrame:
        if sizes[join_key] <= BROADCAST_ENTRIES:
            return links.join(F.broadcast(vector), join_key)
        return join_skewed(links, vector, join_key)

    reviewer_effects = (
        join_links(state.select("product", "direction"), "product")
        .groupBy("author")
        .agg((F.sum("direction") / (F.count("*") + penalty)).alias("share"))
    )
    corrections = (
        join_links(reviewer_effects, "author")
        .groupBy("product")
        .agg(F.sum("share").alias("share"))
    )
    matvec = F.expr("weight * direction - share")
    return state.join(corrections, "product").withColumn("image", matvec).drop("share")
