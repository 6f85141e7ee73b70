"""Score and label review sentiment using a table of feature weights."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, LongType

from starsift.functions.columns import ColumnOrName, column, digest
from starsift.functions.reviews import sentiment_index, text_label
from starsift.functions.text import make_feature_scorer, features
from starsift.operators.cleaning import (
    FIRST_REVIEW_ORDER,
    clean_reviews,
    is_complete_review,
    with_review_metrics,
)
from starsift.operators.joins import KeySalter, join_salted, join_skewed, count_by_key
from starsift.operators.ordering import keep_first
from starsift.workspace import materialize, materialize_table

# Models within both limits are broadcast, using at most about 70 MB and typically a tenth of that.
MAX_BROADCAST_FEATURES = 500_000
BROADCAST_FEATURE_BYTES = 128

MEASURES = ("vote_count", "review_length", "overall")
SCORED_COLUMNS = (
    "asin",
    "brand",
    "review_text",
    "predicted_sentiment",
    "sentiment_index",
    *MEASURES,
)


class SentimentModel:
    """Scores a text by summing the weights of its distinct features.

    ``weights`` is any DataFrame with a unique ``feature`` and a numeric ``weight``. Its size is
    checked on construction. Small models are broadcast, so texts are scored map-side without a
    shuffle. Larger models are joined to the exploded text features, with the same result.
    """

    def __init__(
        self, weights: DataFrame, broadcast_features: int = MAX_BROADCAST_FEATURES
    ):
        self._whole = isinstance(weights.schema["weight"].dataType, IntegralType)
        self._weight_type = LongType() if self._whole else DoubleType()
        weight = F.col("weight").cast(self._weight_type)
        self._weights = weights.select("feature", weight).dropna()
        self._scorer = self._broadcast_scorer(broadcast_features)

    def score(self, df: DataFrame, text_col: ColumnOrName = "review_text") -> DataFrame:
        """Add ``matched_features`` and ``score``, which is null if no feature has a weight."""
        df = df.drop("matched_features", "score")
        if self._scorer is None:
            return self._score_by_join(df, text_col)
        scored = df.withColumn("_scored", self._scorer(column(text_col)))
        return scored.select("*", "_scored.*").drop("_scored")

    def label(self, df: DataFrame, text_col: ColumnOrName = "review_text") -> DataFrame:
        """Add the ``score`` columns, ``predicted_sentiment`` and ``sentiment_index``."""
        labelled = self.score(df, text_col).withColumn(
            "predicted_sentiment", text_label("score")
        )
        return labelled.withColumn(
            "sentiment_index", sentiment_index("predicted_sentiment")
        )

    def _broadcast_scorer(self, max_features: int) -> Callable[[Column], Column] | None:
        """Collect a bounded number of weights and build a scorer only if the whole model fits."""
        bounded_feature = F.when(
            F.octet_length("feature") <= BROADCAST_FEATURE_BYTES, F.col("feature")
        )
        weights = (
            self._weights.select(bounded_feature.alias("feature"), "weight")
            .limit(max_features + 1)
            .toArrow()
        )
        could_overflow = (
            np.abs(weights["weight"].to_numpy().astype(float)).sum() >= 2**62
        )
        if (
            len(weights) > max_features
            or weights["feature"].null_count
            or could_overflow
        ):
            return None
        broadcast_weights = self._weights.sparkSession.sparkContext.broadcast(
            weights.combine_chunks()
        )
        return make_feature_scorer(broadcast_weights, self._weight_type)

    def _score_by_join(self, df: DataFrame, text_col: ColumnOrName) -> DataFrame:
        keyed = df.withColumn("_text_key", digest(text_col))
        distinct_texts = keyed.select(
            "_text_key", column(text_col).alias("text")
        ).dropDuplicates(["_text_key"])
        weight_sum = F.sum(
            F.col("weight").cast("decimal(28, 0)" if self._whole else "double")
        )
        if self._whole:
            # Clamp to the 64-bit range so that an overflowing sum keeps its sign.
            weight_sum = F.greatest(
                F.least(weight_sum, F.lit(2**63 - 1)), F.lit(-(2**63))
            )
        text_features = distinct_texts.select(
            "_text_key", F.explode(features("text")).alias("feature")
        )
        scores = (
            join_skewed(text_features, self._weights, "feature")
            .groupBy("_text_key")
            .agg(
                F.count("*").cast("int").alias("matched_features"),
                weight_sum.cast(self._weight_type).alias("score"),
            )
        )
        scored = join_skewed(keyed, scores, "_text_key", "left").drop("_text_key")
        return scored.fillna({"matched_features": 0})


def join_brands(df: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each row of ``df``, derived from ``reviews``, to its product's distinct brands."""
    return join_salted(df, get_product_brands(products), reviews)


def join_brands_to_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join per-product totals to each product's distinct brands, as in ``join_brands``.

    Given totals of clean reviews, this yields the scored table's aggregates without building it.
    """
    return join_skewed(totals, get_product_brands(products), "asin")


def get_reviews_with_metrics(
    reviews: DataFrame,
    model: SentimentModel | None = None,
    dedup_order: Sequence[ColumnOrName] = FIRST_REVIEW_ORDER,
) -> DataFrame:
    """Return clean reviews with vote count, length and, if a model is given, sentiment label.

    Metrics are computed before the shuffle, so reports that omit the text only shuffle narrow rows.
    """
    return clean_reviews(
        with_review_metrics(reviews if model is None else model.label(reviews)),
        dedup_order,
    )


def get_branded_reviews(
    reviews: DataFrame,
    products: DataFrame,
    dedup_order: Sequence[ColumnOrName] = FIRST_REVIEW_ORDER,
    review_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per clean review and brand, with its text, vote count and length.

    Deduplication and the brand join share one shuffle by product. Skewed product keys are salted
    by text hash, which keeps duplicates in the same partition. If the review ``count`` per ``asin``
    is already materialized, pass it as ``review_counts`` to save a scan.
    """
    review_counts = (
        materialize(count_by_key(reviews, "asin"))
        if review_counts is None
        else review_counts
    )
    salter = KeySalter(reviews, "asin", review_counts)
    complete = _deduplicate_skewed_reviews(
        with_review_metrics(reviews.where(is_complete_review())), salter, dedup_order
    )
    partitioned = salter.scatter(complete, "review_text").repartition(*salter.keys)
    deduplicated = keep_first(partitioned, [*salter.keys, "review_text"], dedup_order)
    branded = deduplicated.join(
        salter.replicate(get_product_brands(products)), salter.keys
    )
    return branded.select("review_id", "asin", "brand", *MEASURES, "review_text")


def scored_reviews(
    reviews: DataFrame,
    products: DataFrame,
    model: SentimentModel,
    dedup_order: Sequence[ColumnOrName] = FIRST_REVIEW_ORDER,
    review_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the scored table, one row per clean review and brand. Dropped rows are never scored."""
    return model.label(
        get_branded_reviews(reviews, products, dedup_order, review_counts)
    ).select(*SCORED_COLUMNS)


def get_product_brands(products: DataFrame) -> DataFrame:
    return products.select("asin", "brand").where("brand IS NOT NULL").distinct()


def _deduplicate_skewed_reviews(
    reviews: DataFrame, salter: KeySalter, dedup_order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate reviews that have enough duplicates to overload one task, keeping the first.

    There are only a few such reviews per shuffle partition, so they can be broadcast.
    """
    hashed = reviews.withColumn("_copy", F.xxhash64("asin", "review_text"))
    hot_keys = materialize_table(salter.crowds(hashed, "_copy"))
    if hot_keys.isEmpty():
        return reviews
    id_struct = F.struct("review_id")
    deduplicated = clean_reviews(
        hashed.join(F.broadcast(hot_keys), "_copy", "left_semi"), dedup_order
    )
    retained_ids = deduplicated.groupBy("_copy").agg(
        F.collect_list(id_struct).alias("_kept")
    )
    joined = hashed.join(F.broadcast(retained_ids), "_copy", "left")
    is_retained = F.col("_kept").isNull() | F.array_contains("_kept", id_struct)
    return joined.where(is_retained).drop("_copy", "_kept")
