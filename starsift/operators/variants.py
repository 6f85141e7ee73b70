"""Product variants, modelled as a graph that links ASINs listed in the same recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalogue import is_known_brand, listed_ids
from starsift.functions.columns import digest
from starsift.operators.graphs import find_connected_components, find_nearest_labels
from starsift.operators.joins import join_skewed
from starsift.operators.totals import FLOAT_STARS_MEAN, aggregate_ratings
from starsift.workspace import materialize


def find_product_families(recommendations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each listed ASIN with its product family's ID, size, review count and mean rating."""
    edges = materialize(
        _parse_id_lists(recommendations)
        .select(F.array_min("ids").alias("parent"), "ids")
        .select(F.explode("ids").alias("node"), "parent")
        .distinct()
    )
    components = find_connected_components(edges.where("node != parent"))
    members = materialize(
        edges.select("node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS asin", "coalesce(parent, node) AS family_id")
    )
    family_stats = (
        members.join(aggregate_ratings(reviews, stars=FLOAT_STARS_MEAN), "asin", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"),
            F.sum(F.zeroifnull("reviews")).alias("family_reviews"),
            *FLOAT_STARS_MEAN.merged(),
        )
    )
    return join_skewed(members, family_stats, "family_id").select(
        "asin",
        "family_id",
        "family_size",
        "family_reviews",
        FLOAT_STARS_MEAN.value().alias("family_stars"),
    )


def infer_missing_brands(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    """Infer each unknown brand from the nearest branded variant and report the hop count."""
    brands = materialize(
        products.where("asin IS NOT NULL")
        .groupBy(F.col("asin").alias("node"))
        .agg(F.min(F.when(is_known_brand(), F.col("brand"))).alias("label"))
    )
    members = (
        _parse_id_lists(recommendations)
        .where(F.col("asins").contains(","))
        .select(digest("asins").alias("group"), "ids")
        .select("group", F.explode("ids").alias("node"))
    )
    nearest_labels = find_nearest_labels(join_skewed(members, brands, "node", "left"))
    unbranded = brands.where("label IS NULL").select("node")
    return unbranded.join(nearest_labels, "node", "left").toDF(
        "asin", "inferred_brand", "hops"
    )


def _parse_id_lists(recommendations: DataFrame) -> DataFrame:
    id_lists = recommendations.select("asins").distinct()
    return id_lists.withColumn("ids", listed_ids(normalize=True))
